"""Default settings shared by the built-in queries and the corpus pipeline."""

import warnings

from pyspark.sql import SparkSession

from starloom.llm.packing import PackingLimits

TOKENIZER_FILE = "word_bpe_49k.json"

PACKING_END_ID = 1
PACKING_LIMITS = PackingLimits(
    tokens=2048, segments=256, loss_tokens=2048, widest_gap=16, bare_powers_of_two=True
)

# Session config for the pseudonymization key. Spark redacts "secret" settings in logs.
PSEUDONYM_KEY_SETTING = "spark.starloom.pseudonymSecret"
_INSECURE_DEFAULT_KEY = "starloom trial key, known to everyone"


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or warn and fall back to a public default."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key.encode()
    warnings.warn(
        f"set {PSEUDONYM_KEY_SETTING}, or anyone can undo the pseudonyms", stacklevel=2
    )
    return _INSECURE_DEFAULT_KEY.encode()
