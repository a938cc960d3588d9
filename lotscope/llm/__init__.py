"""Operators that turn a table of documents into language-model training data.

Every operator takes a DataFrame with (at least) ``doc_id`` and ``text`` and
returns a DataFrame.  Text work runs inside Spark tasks over Arrow batches with
vectorised numpy; shuffles carry hashes, counts and ids wherever they can.
"""
