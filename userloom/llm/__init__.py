"""Operations on text corpora for language-model training data.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
further columns) and returns a DataFrame; ``userloom.llm.queries`` applies
each one to a folder of Parquet tables.
"""
