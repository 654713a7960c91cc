"""Operations that prepare text corpora for language-model training.

Per-document work runs in Arrow batches inside Spark tasks; grouping, joins and
ordering are Spark shuffles. Nothing else in the library imports this package.
"""
