"""Operators for preparing language-model training text: scoring, scanning, de-duplicating,
mixing and tokenising whole documents. Every operator takes a DataFrame with the columns of
``documents`` (doc_id, text, ...) and leaves columns it does not know alone."""
