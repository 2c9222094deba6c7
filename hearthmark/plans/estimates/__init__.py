"""Evaluation of logged model estimates against actual sale prices."""
