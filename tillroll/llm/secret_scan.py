"""Secret scan: finds values that may be credentials, and removes false positives with a random forest.

Candidates are words that mix letters and digits, or that are assigned to a name such as ``password``; a line of JSON or
a query string holds one for each of its names.  The forest sees
how long a candidate is, how often its characters change kind, how much of it dictionary words cover, whether it lies in
a path, address or e-mail, and which words stand beside it.

The forest learns from labelled findings.  Where no one has labelled any, :func:`rule_labels` labels the plain cases:
keys of a known format and random values assigned to a credential name are secrets; addresses and file paths without
such a name, and short or regular values far from any, are not.  Everything between is left to the forest.

Null and empty texts have no findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.near_duplicates import document_key

CREDENTIAL = r"(?i:passw|passphrase|secret|token|api.?key|access.?key|private.?key|credential|auth)"
#: Keys that are known by their form alone.
KEY_FORMATS = (
    r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[oprsu]_[A-Za-z0-9]{36}|github_pat_\w{22}|glpat-[\w-]{20}|xox[abeoprs]-[\w-]{10}"
    r"|[rs]k_(?:live|test)_\w{16}|sk-(?=[\w-]*[0-9])[\w-]{32}|AIza[\w-]{35}|eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+)|-----BEGIN [A-Z0-9 ]*PRIVATE KEY"
)
#: Addresses, e-mail addresses, host and file names.
ADDRESS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|www\.)|^[\w.+-]+@(?:[\w-]+\.)+[A-Za-z]{2,}$|^(?:[\w-]+\.)+[a-z]{2,}(?:[:/]|$)"
#: Words that names, addresses and file paths are made of.
DICTIONARY = (
    "about", "account", "admin", "archive", "article", "author", "block", "build", "cache", "class", "client", "code", "com", "config",
    "content", "count", "data", "default", "demo", "docs", "download", "error", "event", "example", "field", "file", "folder", "form",
    "group", "header", "home", "host", "html", "http", "image", "index", "info", "item", "lang", "level", "library", "license", "line",
    "link", "list", "local", "mail", "main", "menu", "model", "module", "name", "net", "news", "node", "number", "order", "org", "page",
    "part", "path", "photo", "port", "post", "product", "project", "public", "record", "release", "report", "sample", "section", "server",
    "service", "site", "source", "status", "style", "system", "table", "task", "test", "text", "time", "title", "type", "update", "user",
    "value", "version", "view", "web", "width", "window", "www",
)
#: Labelled findings used for fitting, about this many.
LABELLED_FINDINGS = 20_000

FEATURES = (
    "length", "digit_share", "transitions", "distinct_share", "dictionary_coverage", "in_path", "assigned", "credential_name", "credential_near",
    "known_key",
)

# Repeated groups are possessive, as others overflow the stack on long texts.
_NAME = r"(?:(?i:api|access|private) (?=(?i:key)))?+[\p{L}\p{N}_][\p{L}\p{N}_.-]*+"
_SIGN = r"[\"'`\])\\]*+\s*+[=:]++>?+(?!//)"
_BARE_WORD = r"[A-Za-z0-9][A-Za-z0-9_+/@.~:-]{4,}[A-Za-z0-9]"
# A quoted value goes on to its closing quote; a bare one to a blank or quote, or to signs before these or the next name.
_QUOTED = "|".join(rf"\\++{q}[^\n]*?\\++{q}|{q}[^{q}\\\n]*+(?:\\.[^{q}\\\n]*+)*+{q}" for q in "\"'`")
_ENDING = rf"\s|[\"`<]|$|(?<=[,;&])(?:amp;)?{_NAME}[\"'`]?[=:]"
_UNQUOTED = rf"(?![\[{{(]++(?:\s|[\"'`]|{_NAME}[\"'`]?\s*+[=:]))(?:[^\s\"`<.,;&'>)\]}}]++|<(?![/!\p{{L}}])|[.,;&'>)\]}}]++(?!{_ENDING}))++"
_PRIVATE_KEY = r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z0-9 ]*-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)"
_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+://"
# Addresses are left to be cut into their own names and values.  A name on the next line has no part in this one's value.
_GAP = rf"(?:[^\S\n]*+(?!\n)|\s*+(?!{_NAME}[\"'`]?\s*+[=:]))(?!{_NAME}:\s)(?!\\*+[\"'`]?{_SCHEME})(?:(?i:bearer|basic) ++)?+"
_VALUE = rf"{_GAP}(?:[\"'`]?{_PRIVATE_KEY}|{_QUOTED}|[\"'`]?{_UNQUOTED})"
_LOGIN = rf"{_SCHEME}[^\s/:@\"'`<>]*+:([^\s/\"`<>]+)@"
_QUOTED_WORD = "|".join(
    rf"(?<![\p{{L}}\p{{N}}]){q}(?![^{q}\s]*?(?:://|{CREDENTIAL}[^{q}\s=:]*+[=:]))[^{q}\s]++{q}(?!\s*+[=:])" for q in "\"'`"
)
_QUOTES = r"^\\*[\"'`]|\\*[\"'`]$"
#: What a text is cut into: keys, credential names with their values, logins in addresses, other names with their sign, and words.
_WORD = "|".join(
    (
        _PRIVATE_KEY,
        rf"(?={_NAME}{_SIGN})(?=[\p{{L}}\p{{N}}_.-]*?{CREDENTIAL}){_NAME}{_SIGN}{_VALUE}",
        _LOGIN,
        rf"(?=[\p{{L}}_]){_NAME}{_SIGN}",
        _QUOTED_WORD,
        _BARE_WORD,
        r"[\p{L}\p{N}_]++",
    )
)
_ASSIGNED = rf"(?s)^(?=[\p{{L}}\p{{N}}_.-]*?{CREDENTIAL})({_NAME}){_SIGN}\s*+(?:(?i:bearer|basic) ++)?+(.+)$"


def findings(documents: DataFrame) -> DataFrame:
    """Every candidate with its place in the text, the name it is assigned to and its features.

    ``place`` counts the words and assignments of the text from 0.
    """
    promising = documents.where(F.col("text").rlike(r"[0-9]") | F.col("text").rlike(CREDENTIAL))
    worded = promising.select("doc_id", document_key().alias("key"), F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)).alias("words"))
    word = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    mixed = lambda text: text.rlike("[0-9]") & text.rlike("[A-Za-z]")

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: (F.length(word(i)) >= 6) & (mixed(word(i)) | word(i).rlike(CREDENTIAL) | word(i - 1).rlike(CREDENTIAL)))
    near = lambda i: F.struct(i.alias("place"), *(word(i + d).alias(name) for name, d in (("third", -3), ("second", -2), ("last", -1), ("word", 0), ("next", 1))))
    found = worded.select("doc_id", "key", F.explode(F.transform(places, near)).alias("at")).select("doc_id", "key", "at.*")

    assigned, login = F.regexp_extract("word", _ASSIGNED, 2), F.regexp_extract("word", f"^{_LOGIN}$", 1)
    name = (
        F.when(assigned != "", F.regexp_extract("word", _ASSIGNED, 1))
        .when(login != "", "password")
        .otherwise(F.regexp_extract("last", f"^({_NAME}){_SIGN}$", 1))
    )
    whole = F.col("word").rlike(f"^(?:{_PRIVATE_KEY}|{_QUOTED})$")
    value = (
        F.when(assigned != "", F.regexp_replace(assigned, _QUOTES, ""))
        .when(login != "", login)
        .when(whole, F.regexp_replace("word", _QUOTES, ""))
        .otherwise(F.regexp_extract("word", _BARE_WORD, 0))
    )
    valued = found.select("*", name.alias("name"), value.alias("value")).where(F.length("value") >= 6).where(mixed(F.col("value")) | F.col("name").rlike(CREDENTIAL))
    size = F.length("value")
    share = lambda rest: 1 - F.length(F.regexp_replace(F.lower("value"), rest, "")) / size
    changes = F.size(F.split("value", r"(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])|(?<=[a-z])(?=[A-Z])")) - 1
    known_key = F.col("value").rlike(KEY_FORMATS)
    # Keys may hold slashes as well, but their characters change kind more often than those of a path.
    path = F.col("value").contains("/") & (F.col("value").rlike(r"\.[A-Za-z][A-Za-z0-9]{0,4}$") | (changes / size < 0.15))
    flag = lambda condition: condition.cast("double")
    return valued.select(
        "doc_id", "key", "place", "name", "value",
        size.cast("double").alias("length"),
        share("[0-9]").alias("digit_share"),
        (changes / size).alias("transitions"),
        (F.size(F.array_distinct(F.split("value", ""))) / size).alias("distinct_share"),
        share("|".join(DICTIONARY)).alias("dictionary_coverage"),
        flag(~known_key & (F.col("value").rlike(ADDRESS) | path)).alias("in_path"),
        flag(F.col("name") != "").alias("assigned"),
        flag(F.col("name").rlike(CREDENTIAL)).alias("credential_name"),
        flag(F.concat_ws(" ", "third", "second", "last", "next").rlike(CREDENTIAL)).alias("credential_near"),
        flag(known_key).alias("known_key"),
    )


_RANDOM = "transitions >= 0.15 and dictionary_coverage < 0.3"


def rule_labels(found: DataFrame) -> DataFrame:
    """``found`` with ``is_secret`` (1 or 0) where the case is plain; the rest is left out."""
    return found.withColumn("is_secret", _rule_label()).where("is_secret is not null")


def _rule_label() -> Column:
    plain_secret = f"known_key = 1 or (credential_name = 1 and length >= 8 and in_path = 0 and {_RANDOM})"
    plain_text = f"credential_name = 0 and (in_path = 1 or (credential_near = 0 and (length < 16 or not ({_RANDOM}))))"
    return F.when(F.expr(plain_secret), 1.0).when(F.expr(plain_text), 0.0)


def judge(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """``found`` with ``secret_probability`` from a forest fitted on ``labelled`` (features and ``is_secret``).

    Keys of a known format are secrets whatever the forest has seen.

    With labels of one kind only, or none, there is nothing to learn from.  Then the plain cases of :func:`rule_labels`
    are judged by rule, and of the others those count as secrets that have a credential name, or are random and near one.
    """
    counts = {row["is_secret"]: row["count"] for row in labelled.groupBy("is_secret").count().collect()}
    if len(counts) < 2:
        doubtful = F.expr(f"credential_name = 1 or (credential_near = 1 and {_RANDOM})").cast("double")
        return found.withColumn("secret_probability", F.coalesce(_rule_label(), doubtful))
    share = min(1.0, LABELLED_FINDINGS / sum(counts.values()))
    picked = labelled.where(F.pmod(F.xxhash64("key", "place"), F.lit(1 << 20)) < share * (1 << 20))
    weight = F.when(F.col("is_secret") == 1, 1 / counts[1.0]).otherwise(1 / counts[0.0]) * min(counts.values())
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(labelCol="is_secret", weightCol="weight", numTrees=30, maxDepth=6, seed=3)
    model = forest.fit(vectors.transform(picked.withColumn("weight", weight)))
    judged = model.transform(vectors.transform(found))
    probability = F.when(F.col("known_key") == 1, 1.0).otherwise(vector_to_array("probability")[1])
    return judged.select(*found.columns, probability.alias("secret_probability"))


def redact(documents: DataFrame, secrets: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every value of ``secrets`` (key, value) replaced in its own text; all columns stay."""
    longest_first = F.reverse(F.array_sort(F.collect_set(F.struct(F.length("value").alias("size"), "value"))))
    by_document = secrets.groupBy(F.col("key").alias("__key")).agg(longest_first.alias("__secrets"))
    cleaned = F.aggregate("__secrets", F.col("text"), lambda text, secret: F.replace(text, secret["value"], F.lit(mark)))
    joined = documents.withColumn("__key", document_key()).join(by_document, "__key", "left")
    return joined.withColumn("text", F.when(F.col("__secrets").isNull(), F.col("text")).otherwise(cleaned)).select(*documents.columns)
