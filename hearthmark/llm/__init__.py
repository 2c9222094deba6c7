"""Operators that prepare text corpora for training language models.

`jobs` applies each operator to the corpus tables. Nothing else in the library depends on this
package.
"""
