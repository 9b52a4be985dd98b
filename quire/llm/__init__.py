"""Operators that prepare text corpora for training language models."""

from quire.session import ship_package

ship_package()
