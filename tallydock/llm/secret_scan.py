"""Finding and redacting credentials with built-in functions only.

A wide pattern picks candidates. A random forest, trained on labelled findings, then removes the false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.forest import train_forest
from tallydock.llm.frames import (
    PassthroughColumns,
    with_columns_computed_once,
    select_exact,
    prefix_sums,
)
from tallydock.llm.secret_features import SECRET_WORDS, extract_finding_features
from tallydock.session import materialize

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_KEY_LABEL = "[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# A private key up to its end mark, or if it was cut short, as far as its headers and Base64 lines go.
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?:(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
    r"|(?:(?:\s|\\[rn])*+(?:(?:Proc-Type|DEK-Info|Version|Comment): [^\n\\]*+|[A-Za-z0-9+/=]{16,}+))++)"
)
_URL_PASSWORD = r"(?<=:)(?<=://[\w.-]{0,40}:)[^\s/@]++(?=@)"
_VALUE_CHARACTER = r"""[^\s"',;:=()<>\[\]{}]"""
_SECRET_NAME = f"(?i:(?:{'|'.join(SECRET_WORDS)})s?)"
_ASSIGNMENT = r"""["']?+[ \t]*+[:=]"""
_PADDING = r"""[ \t]*+["']?+"""
# What stands between a name and its value. Only after a credential word may the value be short.
_VALUE_PREFIX = (
    rf"(?:(?<=\w)(?={_ASSIGNMENT})(?<={_SECRET_NAME}){_ASSIGNMENT}|(?<==)(?<={_SECRET_NAME}=)){_PADDING}"
    rf"|(?<=[:=]){_PADDING}(?={_VALUE_CHARACTER}{{8}})"
)
_CANDIDATE = "|".join(
    (
        _PRIVATE_KEY,
        _URL_PASSWORD,
        # A value that is assigned to a name. No lookbehind spans a lead of any length, so it is matched as group 1.
        rf"({_VALUE_PREFIX})(?:{_PRIVATE_KEY}|{_URL_PASSWORD}|(?!//){_VALUE_CHARACTER}++={{0,2}}(?![\w:]))",
        # A signed web token, or a long run of key characters with a digit or an inner capital.
        rf"(?<!{_KEY_CHARACTER})(?:eyJ[\w-]++\.[\w-]++\.[\w-]++"
        rf"|(?={_KEY_CHARACTER}{{16}}).[a-z+/_-]*+[A-Z0-9]{_KEY_CHARACTER}*+(?:={{1,2}}(?![\w\"']))?)",
    )
)
_CONTEXT_CHARS = 60
_FINDING_COLUMNS = ("value", "before", "after", "path")
_SECRET_TYPE = "struct<start: bigint, length: bigint, score: double>"


@dataclass(frozen=True)
class SecretModel:
    """`votes` is SQL over a struct `f` of features, so a model is plain text. `threshold` of them make a secret."""

    votes: str
    threshold: float = 0.5

    def judge(self, findings: DataFrame) -> DataFrame:
        """Add the `score` of each `value`, given its `path` and the text `before` and `after` it."""
        carried = PassthroughColumns(findings, *_FINDING_COLUMNS)
        described = with_columns_computed_once(
            carried.rows, f=extract_finding_features(*_FINDING_COLUMNS)
        )
        return carried.restore(described, score=F.expr(self.votes))


def train_secret_model(
    findings: DataFrame, max_rows: int = 50_000, trees: int = 25, depth: int = 9
) -> SecretModel:
    """Fit a forest to findings labelled `is_secret`, on at most `max_rows` of them, chosen by hash.

    Findings without a label are ignored. With none left, nothing has been ruled out and every candidate is a secret.
    """
    labelled = select_exact(findings, *_FINDING_COLUMNS, "is_secret").filter(
        "is_secret IS NOT NULL"
    )
    sample = labelled.orderBy(F.xxhash64(*labelled.columns)).limit(max_rows)
    described = with_columns_computed_once(
        sample, f=extract_finding_features(*_FINDING_COLUMNS)
    )
    rows = materialize(described.selectExpr("f.*", "double(is_secret) AS label"))
    return SecretModel("1D" if rows.isEmpty() else train_forest(rows, trees, depth))


def redact_secrets(
    docs: DataFrame, model: SecretModel, path: str = "source", mask: str = "[SECRET]"
) -> DataFrame:
    """All rows and columns, with each secret in `text` replaced by `mask`, and with `n_candidates` and `secrets`.

    `secrets` has the `start`, from 0 in code points of the original text, the `length` and the `score` of each. The
    column `path` says where a document comes from. Nothing is shuffled, so no secret is left on an executor's disk.

    A null or empty text stays as it is and has no candidates. A null path is empty, a score at the threshold counts as
    a secret, and repeated rows get equal results. The results replace any columns of the same names. Texts of any
    length are scanned whole, and an empty table gives an empty one.
    """
    carried = PassthroughColumns(docs, "text", path)
    # A text is its gaps and its candidate values in turn, with a gap at each end.
    text, values, gaps, scores = map(F.col, ("text", "_values", "_gaps", "_scores"))
    matches = F.col("_matches")
    leads = F.col("_leads")

    def without_lead(match: Column, at: Column) -> Column:
        return F.substr(match, F.length(leads[at]) + 1)

    def with_lead(gap: Column, at: Column) -> Column:
        return F.concat_ws("", gap, F.get(leads, at))

    def described(value: Column, at: Column) -> Column:
        earlier = F.concat_ws("", F.get(gaps, at - 1), F.get(values, at - 1), gaps[at])
        # Alignment must not push a value's name out of its context.
        before = F.right(
            F.regexp_replace(earlier, r"[ \t]{2,}+", " "), F.lit(_CONTEXT_CHARS)
        )
        return extract_finding_features(
            value,
            before,
            F.left(gaps[at + 1], F.lit(_CONTEXT_CHARS)),
            F.col(path).cast("string"),
        )

    def located(end: Column, at: Column) -> Column:
        return F.struct(
            end - F.length(values[at]), F.length(values[at]), scores[at]
        ).cast(_SECRET_TYPE)

    def rewritten(gap: Column, at: Column) -> Column:
        return F.concat_ws(
            "",
            gap,
            F.when(F.get(scores, at) >= model.threshold, mask).otherwise(
                F.get(values, at)
            ),
        )

    rows = with_columns_computed_once(
        carried.rows,
        _matches=F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(_CANDIDATE), 0
        ),
    )
    rows = with_columns_computed_once(
        rows,
        _leads=F.when(
            F.size(matches) > 0, F.regexp_extract_all(text, F.lit(_CANDIDATE), 1)
        ),
    )
    rows = with_columns_computed_once(rows, _values=F.transform(matches, without_lead))
    rows = with_columns_computed_once(
        rows,
        _gaps=F.when(
            F.size(values) > 0, F.transform(F.split(text, _CANDIDATE), with_lead)
        ),
    )
    rows = with_columns_computed_once(rows, _features=F.transform(values, described))
    rows = with_columns_computed_once(
        rows, _scores=F.expr(f"transform(_features, f -> {model.votes})")
    )
    ends = prefix_sums(
        F.transform(values, lambda value, at: F.length(gaps[at]) + F.length(value))
    )
    return carried.restore(
        rows,
        text=F.coalesce(F.array_join(F.transform(gaps, rewritten), ""), text),
        n_candidates=F.size(values).cast("bigint"),
        secrets=F.filter(
            F.transform(ends, located),
            lambda candidate: candidate["score"] >= model.threshold,
        ),
    )
