"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; :mod:`tickerpulse.llm.queries`
applies them to whole tables with production parameters.
"""
