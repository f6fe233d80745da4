"""Operations on text corpora: scanning, filtering, de-duplication, mixing and tokenising.

Each module holds one operation that takes DataFrames and parameters;
``farebox.llm.queries`` runs them over a folder of corpus tables.
"""
