"""humeur: sentiment analytics for short social posts on Spark.

The package cleans, profiles and encodes a labelled corpus, trains and
evaluates a binary classifier, and ingests and scores streams of posts
into a scored table and a document store.  Every job is a DataFrame plan;
Python runs inside tasks only for entity decoding, stemming and
vocabulary lookup.
"""
