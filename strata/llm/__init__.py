"""Operators that prepare text corpora for training language models.

Every operator works on whole tables and whole texts.  Rows are documents
``(doc_id, text, lang, source, n_chars)``, pages ``(page_id, url, html)`` or vectors
``(vec_id, embedding)``.
"""
