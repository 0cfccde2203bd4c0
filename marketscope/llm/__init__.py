"""Operators for preparing language-model training data.

``marketscope.llm.queries`` applies each operator to whole tables;
nothing outside this package depends on it.
"""
