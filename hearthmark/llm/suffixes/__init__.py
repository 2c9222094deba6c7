"""Exact substring deduplication with a sparse suffix array, built by distributed merge sort.

`anchors` samples the suffixes, and `seeds` filters them to candidate matches. `runs` sorts and
front-codes them, `loser_tree` merges runs, and `exchange` shuffles them across the cluster.
`repeats` finds the duplicate spans in the merged array, and `dedup` removes them from the texts.
"""
