"""Vocabularies that map teams, quarterbacks and coaches to indices, stored as one table ``domain, token, idx``."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.config import SIDES
from matchcast.operators.ordering import with_row_number
from matchcast.runtime import create_small_df

PAD, UNKNOWN = "<PAD>", "<UNK>"
RESERVED_TOKENS = {PAD: 0, UNKNOWN: 1}
VOCABULARY_SCHEMA = "domain string, token string, idx int"


class DomainColumns(NamedTuple):
    """A domain's token and index column names, without the home/away prefix."""

    token: str
    index: str


DOMAINS = {
    "team": DomainColumns("team", "team_id"),
    "qb": DomainColumns("qb_id", "qb_idx"),
    "coach": DomainColumns("coach", "coach_idx"),
}
TOKEN_COLUMNS = [
    f"{side}_{domain_cols.token}" for domain_cols in DOMAINS.values() for side in SIDES
]
INDEX_COLUMNS = [
    f"{side}_{domain_cols.index}" for domain_cols in DOMAINS.values() for side in SIDES
]


def explode_game_tokens(
    games: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode games into one row per non-null token: ``domain``, ``token`` and ``sign`` (1 for home, -1 for away)."""
    token_structs = ", ".join(
        f"struct('{domain}' AS domain, {side}_{domain_cols.token} AS token, {sign} AS sign)"
        for domain, domain_cols in DOMAINS.items()
        for side, sign in zip(SIDES, (1, -1), strict=True)
    )
    return games.selectExpr(
        *passthrough_cols, f"inline(array({token_structs}))"
    ).filter("token IS NOT NULL")


def build_vocabularies(games: DataFrame) -> DataFrame:
    """Build a vocabulary per domain: the two reserved tokens, then distinct tokens from index 2 in code-point order."""
    tokens = (
        explode_game_tokens(games)
        .filter(~F.col("token").isin(*RESERVED_TOKENS))
        .select("domain", "token")
        .distinct()
    )
    indexed_tokens = with_row_number(tokens, ["domain"], "token", "position")
    reserved_rows = [
        (domain, token, idx)
        for domain in DOMAINS
        for token, idx in RESERVED_TOKENS.items()
    ]
    return indexed_tokens.selectExpr(
        "domain", "token", "int(position + 1) AS idx"
    ).unionByName(
        create_small_df(games.sparkSession, reserved_rows, VOCABULARY_SCHEMA).coalesce(
            1
        )
    )


def save_vocabularies(vocabularies: DataFrame, path: str) -> None:
    """Write the vocabularies as UTF-8 JSON Lines partitioned by domain, overwriting existing output."""
    vocabularies.write.mode("overwrite").option("encoding", "UTF-8").partitionBy(
        "domain"
    ).json(path)


def load_vocabularies(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(VOCABULARY_SCHEMA).json(path).select("domain", "token", "idx")
    )


def encode(
    df: DataFrame, vocabularies: DataFrame, domain: str, token_col: str, index_col: str
) -> DataFrame:
    """Set ``index_col`` to the vocabulary index of ``token_col``. Null and unseen tokens get the ``UNKNOWN`` index."""
    known_tokens = vocabularies.filter(
        f"domain = '{domain}' AND idx > {RESERVED_TOKENS[UNKNOWN]}"
    )
    return (
        df.join(
            known_tokens.selectExpr("token AS _token", "idx AS _idx"),
            F.expr(f"{token_col} = _token"),
            "left",
        )
        .withColumn(index_col, F.expr(f"coalesce(_idx, {RESERVED_TOKENS[UNKNOWN]})"))
        .drop("_token", "_idx")
    )


def encode_games(games: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Add any ``INDEX_COLUMNS`` missing from ``games``."""
    existing_cols = set(games.columns)
    for domain, domain_cols in DOMAINS.items():
        for side in SIDES:
            if f"{side}_{domain_cols.index}" not in existing_cols:
                games = encode(
                    games,
                    vocabularies,
                    domain,
                    f"{side}_{domain_cols.token}",
                    f"{side}_{domain_cols.index}",
                )
    return games
