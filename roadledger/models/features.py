"""Token-based incident features that handle both null and unseen values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat_ws, lit

HASH_BUCKETS = 1 << 18


def attribute_tokens(columns: Sequence[str]) -> Column:
    """Return one token per column: ``name=value``, or just the name if the value is null."""
    return array(*(concat_ws("=", lit(name), col(name)) for name in columns))


def build_vectorizer() -> Pipeline:
    """Build a pipeline from ``tokens`` to ``features``. Feature hashing bounds the model size without dropping tokens.

    Only buckets seen in training become features, so that empty buckets do not dilute the smoothed counts.
    """
    buckets_expr = (
        f"transform(tokens, token -> string(pmod(xxhash64(token), {HASH_BUCKETS})))"
    )
    hasher = SQLTransformer(
        statement=f"SELECT *, {buckets_expr} AS buckets FROM __THIS__"
    )
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", vocabSize=HASH_BUCKETS, binary=True
    )
    return Pipeline(stages=[hasher, vectorizer])
