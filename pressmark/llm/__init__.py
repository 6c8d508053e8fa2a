"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. :mod:`pressmark.llm.jobs` applies each operator to a folder.
"""

from pressmark.session import pickle_module_by_value

pickle_module_by_value(__name__)
