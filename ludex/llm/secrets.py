"""Finding credentials in texts, with a random forest against false alarms.

Long tokens with digits are candidates, and so is whatever is assigned to, or
follows, a word that names a credential, however short it is and whatever
characters it has.  Private keys, tokens of well-known services and passwords in
addresses are candidates wherever they stand.  Most candidates are harmless: checksums, ids, paths, placeholders,
the next word of a sentence.  A random forest judges every candidate by its length,
how its characters change, how much of it is made of dictionary words, the
path it was found under and the words beside it.  It is trained on labelled
findings; ``starter_findings`` makes a set from stated patterns for use until
reviewed findings of one's own exist.  Only DataFrame functions and MLlib run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.common import read_table

PLACEHOLDER = "<secret>"
MIN_PROBABILITY = 0.5
_VALUE = r"([A-Za-z0-9+/_\-]{12,}={0,2})"

#: Words that name a credential, and words that name harmless long values.
SECRET_WORDS = ("password", "passwd", "pwd", "token", "secret", "api_key", "apikey", "api-key",
                "access_key", "auth", "authorization", "bearer", "credential", "private_key")
HARMLESS_WORDS = ("commit", "sha1", "sha256", "md5", "checksum", "digest", "uuid", "revision",
                  "build", "version", "order", "invoice", "phone", "isbn", "etag", "example")

PASSWORD_WORDS = ("password", "passwd", "pwd", "db_password", "user_password")

#: Credentials known by their form: private keys, and the tokens of AWS, GitHub, GitLab, Slack, Stripe,
#: Google, npm, SendGrid and Hugging Face, and signed web tokens.
KNOWN_FORMS = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----(?:(?:[^-]|-(?!----))*+-----END [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)",
    r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b", r"\bgh[pousr]_[A-Za-z0-9]{36,}+", r"\bgithub_pat_[A-Za-z0-9_]{22,}+",
    r"\bglpat-[A-Za-z0-9_\-]{20,}+", r"\bxox[abprs]-[A-Za-z0-9\-]{10,}+", r"\b[sr]k_(?:live|test)_[A-Za-z0-9]{16,}+",
    r"\bAIza[A-Za-z0-9_\-]{35}", r"\bnpm_[A-Za-z0-9]{36}", r"\bSG\.[A-Za-z0-9_\-]{16,}+\.[A-Za-z0-9_\-]{16,}+",
    r"\bhf_[A-Za-z0-9]{30,}+", r"\beyJ[A-Za-z0-9_\-]{10,}+\.[A-Za-z0-9_\-]{10,}+\.[A-Za-z0-9_\-]{10,}+")
_KNOWN = "(?:" + "|".join(KNOWN_FORMS) + ")"
#: A user's name and password in front of a host.
_ADDRESS = r"(\b[A-Za-z][A-Za-z0-9+.\-]{1,20}://[^\s:/@]*+:)([^\s/@]++)(?=@)"

#: Common words in identifiers and placeholders; the corpus adds its own (``common_words``).
DICTIONARY = ("your", "here", "test", "example", "sample", "change", "user", "name", "file", "data",
              "value", "index", "table", "page", "image", "report", "config", "default", "module",
              "function", "service", "release", "version", "update", "account", "number", "content")

#: Words that often stand where a credential could, and expressions that only refer to one.
PLAIN_WORDS = ("required", "optional", "invalid", "expired", "missing", "reset", "none", "null", "nil", "true",
               "false", "string", "str", "int", "bool", "text", "basic", "hidden", "yes", "no", "the", "a", "an",
               "is", "not", "and", "or", "for", "must", "see", "enter", "forgot", "undefined", "empty", "unknown")
_EXPRESSION = r"^[$%]?[{<(\[]|^[A-Za-z_]\w*(\.[A-Za-z_]\w*)+$|^\$[A-Za-z_]+$|^[A-Za-z_][\w.]*[(\[]|^(os|process|self|config|settings|env)\.|^([*x.\-_])\2+$"

#: A credential word, but not author, authentic, secretary or tokenizer.
_CREDENTIAL = "(?i:" + "|".join(SECRET_WORDS) + ")(?!(?i:or|ent|ar|i[sz]))"
#: A name with a credential word in it, with a closing quote or bracket.  It is taken from its
#: start, once, so that long runs of such words take no longer than other text.
_NAME = rf"(?<![\w\-])(?=[\w\-]*{_CREDENTIAL})[\w\-]++[\"'`\])]*+"
_SIGN = r"[ \t]*+(?:[=:]+>?|(?i:is|was)(?=\s+[\"'`]))\s*+"
#: The next word is itself a credential's name with a sign behind it.
_NAMED_NEXT = rf"(?=[^\s=:]*{_CREDENTIAL})[^\s=:]*+[=:]"
#: At most three words may stand between the name and the sign.
_ASSIGNED = _NAME + rf"(?:[ \t]+(?![^\s=:]*{_CREDENTIAL})[^\s=:]{{1,20}}){{0,3}}" + _SIGN + f"(?!{_NAMED_NEXT})"
_FOLLOWED = _NAME + rf"\s++(?:(?i:is|was)\s++)?+(?![=:\"'`]|{_NAMED_NEXT})"
_QUOTED = r"\"[^\"\n]+\"|'[^'\n]+'|`[^`\n]+`"
#: Without quotes a value ends at white space or where the next name is assigned.
_BARE = r"[^\s&,;]*+(?:[&,;](?![\"']?[\w\-]+[\"']?[=:])[^\s&,;]*+)*+"
_ANY_VALUE = f"(?:{_QUOTED}|{_BARE})"

FEATURES = ("length", "digits", "turns", "case_turns", "hex_only", "separators", "dictionary",
            "sample_path", "secret_word", "harmless_word", "assigned", "direct", "password_word", "symbols",
            "plain_word", "expression", "known_form", "in_address", "letters")


def _any(words: tuple[str, ...]) -> str:
    return "(?i)(" + "|".join(words) + ")"


def _pairs(pattern: Column) -> Column:
    """What stands before each match, and the match, from a pattern with these two groups."""
    return F.zip_with(
        F.regexp_extract_all("text", pattern, F.lit(1)), F.regexp_extract_all("text", pattern, F.lit(2)),
        lambda before, token: F.struct(before.alias("before"), token.alias("token"), token.alias("value")))


def _named(pattern: str) -> Column:
    """Values behind a credential's name, as structs of before, token and value."""
    pairs = F.transform(_pairs(F.lit(f"(?=({pattern})({_ANY_VALUE}))")), lambda c: F.struct(
        c["before"], c["token"], F.when(
            c["token"].rlike(f"^(?:{_QUOTED})$"), F.substring(c["token"], F.lit(2), F.length(c["token"]) - 2)).otherwise(
            F.rtrim(F.ltrim(c["token"], F.lit("\"'`")), F.lit(".,;:)]}>\"'`"))).alias("value")))
    return F.filter(pairs, lambda c: ~c["value"].isin("", "~"))


def common_words(docs: DataFrame, size: int = 1000) -> list[str]:
    """The ``size`` words of four letters or more that the most documents hold."""
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?<![\p{L}\p{N}])[a-z]{4,20}(?![\p{L}\p{N}])"), F.lit(0)))).alias("word"))
    return [r[0] for r in words.groupBy("word").count().where("count > 1").orderBy(
        F.col("count").desc(), "word").limit(size).collect()]


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, path, before, token, value): whatever could be a credential.

    ``before`` has the two words in front of a long token, or the name that a
    value is assigned to or follows.
    """
    some = F.col("text").rlike(f"{_KNOWN}|{_ADDRESS}")
    # What is known by its form is taken out first, so that it is not found a second time.
    known = docs.where(some | F.col("text").rlike(f"{_CREDENTIAL}|[A-Za-z0-9+/_\\-]{{12}}")).select(
        "doc_id", F.coalesce("source", F.lit("")).alias("path"),
        F.when(some, F.concat(_pairs(F.lit(f"()({_KNOWN})")), _pairs(F.lit(_ADDRESS)))).alias("known"),
        F.when(some, F.regexp_replace(F.regexp_replace("text", _KNOWN, "~"), _ADDRESS, "$1~")).otherwise(
            F.col("text")).alias("text"))
    named = F.col("text").rlike(_CREDENTIAL)
    # Long values behind a name are found by it, and not a second time as long tokens.
    rest = F.regexp_replace("text", f"({_ASSIGNED}|{_FOLLOWED})(?:(?=[\"'`]?[^\\s\"'`]{{12}}){_ANY_VALUE})", "$1~")
    words = known.select(
        "doc_id", "path", "known", F.when(named, F.concat(_named(_ASSIGNED), _named(_FOLLOWED))).alias("named"),
        F.split(F.when(named, rest).otherwise(F.col("text")), r"\s+").alias("words"))
    found = F.filter(
        F.transform("words", lambda w, i: F.when(
            (F.length(w) >= 12) & w.rlike(r"[0-9]") & w.rlike(_VALUE), i)),
        lambda i: i.isNotNull())
    at = words.withColumn("hits", found).where("size(hits) > 0 OR size(named) > 0 OR size(known) > 0")
    long_tokens = F.flatten(F.transform("hits", lambda i: F.transform(
        F.filter(F.regexp_extract_all(F.get("words", i), F.lit(_VALUE)), lambda v: v.rlike("[0-9]")),
        lambda v: F.struct(
            F.concat_ws(" ", F.slice("words", F.greatest(i - 1, F.lit(1)), F.least(i, F.lit(2)))).alias("before"),
            F.get("words", i).alias("token"), v.alias("value")))))
    none = F.array().cast("array<struct<before: string, token: string, value: string>>")
    return at.select("doc_id", "path", F.explode(F.concat(
        long_tokens, F.coalesce("named", none), F.coalesce("known", none))).alias("c")).select("doc_id", "path", "c.*")


def with_features(findings: DataFrame, dictionary: Sequence[str] = ()) -> DataFrame:
    """Add the forest's features to rows of path, before, token and value.

    ``dictionary`` adds words to the built-in ones, by which placeholders and names are known.
    """
    value, size = F.col("value"), F.length("value")
    # What stands in front of the value, in its own token or in the words before it.
    beside = F.concat_ws(" ", "before", F.expr("substring_index(token, value, 1)"))
    words = sorted({*DICTIONARY, *dictionary}, key=lambda w: (-len(w), w))

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    named = {
        "length": size.cast("double"),
        "digits": share("[0-9]"),
        "turns": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"),
        "case_turns": share("(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        "hex_only": value.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "separators": share(r"[/_\-]"),
        "dictionary": 1 - F.length(F.regexp_replace(value, _any(tuple(words)), "")) / size,
        "sample_path": F.col("path").rlike(_any(("test", "example", "sample", "fixture"))).cast("double"),
        "secret_word": beside.rlike(_CREDENTIAL).cast("double"),
        "harmless_word": beside.rlike(_any(HARMLESS_WORDS)).cast("double"),
        "assigned": beside.rlike("[=:]>?\\s*[\"'`]?$").cast("double"),
        "direct": beside.rlike(f"{_NAME}{_SIGN}[\"'`]?$").cast("double"),
        "password_word": beside.rlike("(?i)pass|pwd").cast("double"),
        # Signs at the end may belong to the sentence.
        "symbols": share(r"[^\p{L}\p{N}\s/_.'’+\-](?=.*[\p{L}\p{N}])"),
        "plain_word": value.rlike(f"(?i)^({'|'.join(PLAIN_WORDS + SECRET_WORDS)})$").cast("double"),
        "expression": value.rlike(_EXPRESSION).cast("double"),
        "known_form": value.rlike(f"^{_KNOWN}$").cast("double"),
        "in_address": F.col("before").rlike(r"://[^\s:/@]*:$").cast("double"),
        "letters": value.rlike(r"^\p{L}+$").cast("double"),
    }
    return findings.withColumns(named)


def starter_findings(spark: SparkSession, rows: int = 4000) -> DataFrame:
    """Made-up labelled findings: path, before, token, value, label.

    Random values in credential assignments are secrets; the same kinds of
    values named as checksums or ids, or standing alone, are not; neither are
    long numbers, identifiers and placeholders, whatever names them.  Half of
    the findings are values of any length behind a credential's name: lower-case
    letters alone are secret if they are assigned to a password, values with digits,
    symbols or mixed case also if they only follow a name, and short numbers if
    they are assigned to a password.  Usual words and expressions never are.
    Every tenth finding is known by its form or stands in an address.
    """
    raw = F.sha2(F.concat(F.lit("finding"), F.col("id").cast("string")), 512)
    size = 14 + F.pmod(F.xxhash64("id"), F.lit(36)).cast("int")
    mixed = F.regexp_replace(F.base64(F.unhex(raw)), "[^A-Za-z0-9]", "")

    def pick(words: tuple[str, ...], salt: int) -> Column:
        return F.element_at(F.array(*map(F.lit, words)), (F.pmod(
            F.xxhash64("id", F.lit(salt)), F.lit(len(words))) + 1).cast("int"))

    kind = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(8))
    random_value = F.when(F.pmod("id", F.lit(2)) == 0, F.substring(raw, F.lit(1), size)).otherwise(
        F.substring(mixed, F.lit(1), size))
    plain_value = F.when(F.pmod("id", F.lit(3)) == 0, F.concat(
        pick(DICTIONARY, 2), F.lit("_"), pick(DICTIONARY, 3), F.lit("_"), pick(DICTIONARY, 4),
        F.pmod("id", F.lit(100)).cast("string"))).otherwise(
        F.rpad(F.abs(F.xxhash64("id")).cast("string"), 16, "7"))
    value = F.when(kind < 6, random_value).otherwise(plain_value)
    name = F.when(kind < 4, pick(SECRET_WORDS, 5)).when(kind == 4, pick(HARMLESS_WORDS, 6)).when(
        kind == 5, pick(("the", "and", "with", "see"), 7)).otherwise(
        pick(SECRET_WORDS + HARMLESS_WORDS, 8))
    spaced = F.pmod("id", F.lit(5)) < 2
    sign = F.when(kind == 5, "").otherwise(pick(("=", ":"), 9))
    # Values of any length behind a name.
    letters = F.substring(F.translate(raw, "0123456789", "ghijklmnop"), F.lit(1), 3 + F.pmod(
        F.xxhash64("id", F.lit(10)), F.lit(18)).cast("int"))
    short = F.substring(mixed, F.lit(1), 6 + F.pmod(F.xxhash64("id", F.lit(11)), F.lit(12)).cast("int"))
    symbols = F.translate(short, "abcdefghijklmABCDEFGHIJKLM", "!$#@%^&*?~!$#@%^&*?~!$#@%^")
    form = F.pmod(F.xxhash64("id", F.lit(12)), F.lit(8))
    password = F.pmod("id", F.lit(2)) == 0
    behind = F.when(form < 2, letters).when(form == 2, F.concat(F.lit("k7"), short)).when(
        form == 3, F.concat(F.lit("R"), symbols, F.lit("q"))).when(
        form == 4, F.when(F.pmod("id", F.lit(3)) == 0, F.initcap(letters)).otherwise(letters)).when(
        form == 5, pick(PLAIN_WORDS, 13)).when(form == 6, F.concat(
            pick(("${", "<", "{{", "get_", "os.environ[", "self.", "$("), 14), letters, F.lit("()"))).otherwise(
        F.substring(F.abs(F.xxhash64("id")).cast("string"), F.lit(1), 1 + F.pmod("id", F.lit(9)).cast("int")))
    follows = (form == 4) | form.isin(2, 3, 5) & (F.pmod(F.xxhash64("id", F.lit(15)), F.lit(2)) == 0)
    behind_name = F.when(form == 7, F.when(password, "password").otherwise("token")).when(
        (form < 2) & password, pick(PASSWORD_WORDS, 16)).when(form < 2, pick(SECRET_WORDS[3:], 16)).otherwise(
        pick(SECRET_WORDS, 16))
    before = F.concat(behind_name, F.when(follows, " ").otherwise(pick((" = ", "=", ": ", ":"), 17)))
    quoted = ~follows & (F.pmod(F.xxhash64("id", F.lit(18)), F.lit(2)) == 0)
    named = F.pmod(F.xxhash64("id", F.lit(19)), F.lit(2)) == 0
    findings = spark.range(rows).select(
        "id", F.when(F.pmod("id", F.lit(9)) == 0, "tests/data").otherwise("src/app").alias("path"),
        F.when(named, before).when(spaced, F.concat(name, F.lit(" "), sign)).otherwise("and").alias("before"),
        F.when(named, F.when(quoted, F.concat(F.lit('"'), behind, F.lit('"'))).otherwise(behind)).when(
            spaced, F.concat(F.lit('"'), value, F.lit('"'))).otherwise(
            F.concat(F.when(kind == 5, "").otherwise(F.concat(name, sign)), value)).alias("token"),
        F.when(named, behind).otherwise(value).alias("value"),
        F.when(named, (form < 2) & password | form.isin(2, 3) | (form == 7) & password & (F.length(behind) > 3)).otherwise(
            kind < 4).cast("double").alias("label"))
    # Known forms, and passwords in addresses: any value there but a usual word.
    known = F.when(F.pmod("id", F.lit(3)) == 0, F.concat(F.lit("ghp_"), F.substring(F.concat(mixed, mixed), 1, 36))).when(
        F.pmod("id", F.lit(3)) == 1, F.concat(F.lit("AKIA"), F.upper(F.substring(raw, 1, 16)))).otherwise(F.concat(
            F.lit("-----BEGIN PRIVATE KEY-----\n"), mixed, F.lit("\n-----END PRIVATE KEY-----")))
    address = F.pmod(F.xxhash64("id", F.lit(20)), F.lit(2)) == 0
    usual = address & (F.pmod(F.xxhash64("id", F.lit(21)), F.lit(4)) == 0)
    special = F.when(usual, pick(SECRET_WORDS[:3], 22)).when(address, F.when(password, letters).otherwise(short)).otherwise(
        known)
    return findings.where("id % 10 <> 0").drop("id").unionByName(spark.range(0, rows, 10).select(
        F.lit("src/app").alias("path"), F.when(address, "postgres://user:").otherwise("").alias("before"),
        special.alias("token"), special.alias("value"), (~usual).cast("double").alias("label")))


def train_filter(findings: DataFrame, trees: int = 30, depth: int = 8,
                 dictionary: Sequence[str] = ()) -> PipelineModel:
    """Fit the forest on labelled findings (path, before, token, value, label)."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11)]).fit(
        with_features(findings, dictionary).select(*FEATURES, "label"))


def scan_secrets(docs: DataFrame, model: PipelineModel,
                 min_probability: float = MIN_PROBABILITY, dictionary: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, n_candidates, n_secrets, secrets (sorted, distinct).

    Null and empty texts have no candidates.  Rows with one doc_id share their findings.  Only doc_id, text and source (as
    the path) are read; other columns are ignored.
    """
    judged = model.transform(with_features(candidates(docs), dictionary)).select(
        "doc_id", "value", (vector_to_array("probability")[1] >= min_probability).alias("secret"))
    found = judged.groupBy("doc_id").agg(
        F.count("*").alias("n_candidates"), F.count(F.when(F.col("secret"), 1)).alias("n_secrets"),
        F.array_sort(F.collect_set(F.when(F.col("secret"), F.col("value")))).alias("secrets"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        F.coalesce("n_secrets", F.lit(0)).alias("n_secrets"),
        F.coalesce("secrets", F.array().cast("array<string>")).alias("secrets"))


def redacted(docs: DataFrame, scanned: DataFrame, placeholder: str = PLACEHOLDER,
             key: str = "doc_id") -> DataFrame:
    """``docs`` with every secret found replaced in the text, longest first.

    Secrets that could be part of a longer word are replaced as whole words only.
    ``key`` is the column that both tables share.
    """
    pattern = "_".join(("secrets", *docs.columns))  # no column of ``docs`` can have this name
    literal = F.transform(F.array_sort("secrets", lambda a, b: F.length(b) - F.length(a)), lambda s: F.concat(
        F.when(s.rlike(r"^[\p{L}\p{N}]"), r"(?<![\p{L}\p{N}])").otherwise(""),
        F.lit(r"\Q"), F.replace(s, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"),
        F.when(s.rlike(r"[\p{L}\p{N}]$"), r"(?![\p{L}\p{N}])").otherwise("")))
    found = scanned.where("n_secrets > 0").dropDuplicates([key]).select(key, F.array_join(literal, "|").alias(pattern))
    clean = F.regexp_replace("text", F.col(pattern), F.lit(re.sub(r"([\\$])", r"\\\1", placeholder)))
    return docs.join(found, key, "left").withColumn(
        "text", F.when(F.col(pattern).isNull(), F.col("text")).otherwise(clean)).select(docs.columns)


def scan_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in all documents."""
    docs = read_table(spark, tables_dir, "documents")
    words = common_words(docs)
    return scan_secrets(docs, train_filter(starter_findings(spark), dictionary=words), dictionary=words)
