"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as an empty string, words are delimited by ASCII whitespace, and
an output column replaces an input column of the same name. No operator truncates text.
"""
