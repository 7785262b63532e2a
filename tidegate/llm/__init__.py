"""Operators that prepare a text corpus for training a language model.

They take a DataFrame with a long `doc_id` and a string `text`. Nothing else in the library depends on them.
"""

from tidegate.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)
