"""Operators that prepare text for training language models: deduplication,
decontamination, filters, classifiers, tokenisation and vector search.

Every operator takes and returns DataFrames and works on whole tables;
``queries`` applies them to the tables of a lake folder.
"""
