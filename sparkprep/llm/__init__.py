"""Operators that prepare text corpora for training language models.

Scoring, filtering, deduplication, decontamination, mixing, sharding and
packing of documents. Each module holds one operator with a general
interface and a thin job that applies it to the tables of a folder.
"""
