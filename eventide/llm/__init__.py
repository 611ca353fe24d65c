"""Preparation of training text at scale: the operators behind a language-model corpus.

Each module holds one operator.  ``jobs`` applies them to stored tables.
Nothing outside this subpackage imports it.
"""
