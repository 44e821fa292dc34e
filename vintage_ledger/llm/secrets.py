"""Credentials in documents, told from harmless look-alikes by a random forest.

A pattern proposes long tokens that mix letters and digits, and whatever is assigned to a name such as
``password``.  Their length, character
transitions, dictionary coverage, path and neighbouring words then go to a forest trained on
labelled findings, which removes false positives such as checksums, versions and identifiers.
Everything runs as DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import broadcast_if_small, durable

_TOKEN = (r"(?=[A-Za-z_+/.-]*[0-9])(?=[0-9_+/.-]*[A-Za-z])[A-Za-z0-9_+/.-]{16,}={0,2}"
          r"(?![A-Za-z0-9_+/=.-])")
#: A token of at least 16 such characters that holds a digit and a letter.  Before an @ it may be the
#: name of an e-mail address, which is none, or the password of ``user:password@host``.
#: A value of at least six characters that follows such a name and = or : may be a password of any shape.
_ASSIGNED = (r"(?<=[=:]\s?[\"']?)(?<=(?i:passw(?:or)?d|pwd|secret|token|key)[\"']?\s?[=:]\s?[\"']?)"
             r"[^\s\"'<>,;&@]{6,}")
CANDIDATE = (rf"(?<![A-Za-z0-9_+/.-])(?:{_TOKEN}(?!@[A-Za-z0-9-]+\.[A-Za-z0-9])"
             rf"|(?<=[^\s:]:)(?<!(?i:mail|from|to|cc):){_TOKEN}(?=@)|{_ASSIGNED})")
CONTEXT = 48

#: Words before a credential, before a look-alike, and words that identifiers are made of.
SECRET_WORDS = ("access", "api", "apikey", "auth", "bearer", "credential", "key", "passwd", "password",
                "private", "pwd", "secret", "token")
HARMLESS_WORDS = ("asset", "checksum", "commit", "digest", "etag", "file", "hash", "id", "image", "isbn", "md5",
                  "order", "revision", "serial", "sha1", "sha256", "uuid", "version")
DICTIONARY = ("account", "admin", "app", "article", "build", "cache", "chapter", "client", "common", "config",
              "content", "controller", "data", "default", "document", "download", "error", "event", "example",
              "file", "final", "handler", "image", "index", "item", "large", "library", "list", "main", "manager",
              "message", "model", "module", "name", "number", "page", "photo", "project", "query", "release",
              "report", "request", "response", "sample", "server", "service", "small", "static", "system", "table",
              "template", "test", "thumb", "title", "update", "upload", "user", "value", "version", "view", "your")
EXAMPLE_PATHS = ("demo", "doc", "docs", "example", "examples", "fixture", "fixtures", "sample", "test", "tests")

FEATURES = ("length", "digits", "upper", "transitions", "coverage", "hexadecimal", "symbols", "assigned", "quoted",
            "secret_word", "harmless_word", "harmless_near", "example_path", "login", "tail", "code", "plain", "hook")
#: Made-up places of credentials (1) and look-alikes (0) to train on: what stands before, the value's shape, what follows.
PLACES = (
    ("export CLOUD_ACCESS_KEY=", "mixed", "\n", 1), ('"client_secret": "', "mixed", '",', 1),
    ('password = "', "phrase", '"', 1), ("passwd: '", "phrase", "'", 1), ("ADMIN_PASSWORD=", "short", "\n", 1),
    ("smtp_password: ", "short", "\n", 1), ("mysql -u root --password=", "short", " shop", 1),
    ('token = "', "hex40", '" ', 1), ("secret token ", "hex40", " and", 1), ("Authorization: Bearer ", "mixed", '"', 1),
    ("api_key: ", "hex32", "\n", 1), ("GET /list?token=", "hex40", "&page=2", 1), ("private key ", "mixed", " keep it", 1),
    ("postgres://shop:", "hex32", "@db.internal", 1), ("ftp://backup:", "mixed", "@files", 1),
    ("redis://main:", "hex40", "@cache", 1), ("git clone https:", "access", "@code.example.org", 1),
    ("curl -X POST https:", "hook", " -d hello", 1), ('"notify": "https:', "hook", '"', 1), ("more ", "hex40", "", 1),
    ("sha256 of the key file: ", "hex64", "\n", 0), ("cache key ", "hex64", " was evicted", 0),
    ("the key has checksum ", "hex64", "", 0), ("signing key fingerprint: ", "hex64", "\n", 0),
    ("fixed in commit ", "hex40", " by", 0), ('etag: "', "hex32", '"', 0), ("md5 = ", "hex32", " ok", 0),
    ("read https:", "article", " today", 0), ('src="https:', "image", '"', 0), ("see ", "file", " and", 0),
    ("page=", "file", "\n", 0), ("order id ", "slug", " was sent", 0), ("branch ", "slug", "", 0),
    ("password: ", "word", " and", 0), ("Forgot your password: ", "word", " it", 0), ("type=string key: ", "word", "\n", 0),
    ("password = ", "call", "\n", 0), ("token: ", "call", ",", 0), ("secret = ", "call", "\n", 0),
    ("sort key: ", "column", "\n", 0),
)
_MARK, _END = "\u0001", "\u0002"


def _any_word(text: Column, words: tuple[str, ...]) -> Column:
    return text.rlike(rf"(?i)(?<![a-z])({'|'.join(words)})(?![a-z])").cast("double")


def _share_left(token: Column, pattern: str) -> Column:
    """Share of a token's characters that ``pattern`` does not match."""
    return F.length(F.regexp_replace(token, pattern, "")) / F.length(token)


def with_features(findings: DataFrame) -> DataFrame:
    """Add the forest's features to findings (``path``, ``before``, ``candidate``, ``after``)."""
    token, before = F.col("candidate"), F.col("before")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(token, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    tail = F.regexp_extract(token, "([A-Za-z0-9]+)=*$", 1)
    # A path names what its last part is, as the words before a token do.
    place = F.concat(before, F.when(token.contains("/"), F.left(token, F.length(token) - F.length(tail))).otherwise(""))
    features = {
        "length": F.length(token).cast("double"),
        "digits": 1 - _share_left(token, "[0-9]"),
        "upper": 1 - _share_left(token, "[A-Z]"),
        "transitions": F.length(kinds) / F.length(token),
        "coverage": 1 - _share_left(token, f"(?i)({'|'.join(DICTIONARY)})"),
        "hexadecimal": token.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "symbols": 1 - _share_left(token, "[^A-Za-z0-9]"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("double"),
        "quoted": before.rlike("[\"']$").cast("double"),
        "secret_word": _any_word(before, SECRET_WORDS),
        "harmless_word": _any_word(place, HARMLESS_WORDS),
        "harmless_near": place.rlike(rf"(?i)(?<![a-z])({'|'.join(HARMLESS_WORDS)})[^a-z]+([a-z]+[^a-z]+){{0,3}}$")
        .cast("double"),
        "example_path": _any_word(F.coalesce("path", F.lit("")), EXAMPLE_PATHS),
        "login": F.coalesce(before.endswith(":") & F.col("after").startswith("@"), F.lit(False)).cast("double"),
        "tail": F.length(tail).cast("double"),
        "code": token.rlike(r"[(){}\[\]$]|^[A-Za-z_]+([._][A-Za-z_]+)+$").cast("double"),
        "plain": token.rlike("^[A-Za-z]?[a-z]{0,12}[.!?]?$").cast("double"),
        "hook": token.rlike("(?i)^//[^/]*(hook|notify|bot|api)[^/]*/.*/[A-Za-z0-9_-]{16,}$").cast("double"),
    }
    return findings.withColumns(features)


def training_findings(spark: SparkSession, rows: int = 12_000) -> DataFrame:
    """Labelled findings to start from, before a team has reviewed any of its own.

    Random values of each shape stand in :data:`PLACES`, after a few unrelated words.
    """
    def number(salt: int, values: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(values)).cast("int")

    def pick(salt: int, values: tuple[str, ...]) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), number(salt, len(values)) + 1)

    def noun(salt: int) -> Column:
        return pick(salt, ("river", "stone", "winter", "candle", "rocket", "garden", "silver", "coffee", "window",
                           "council", "budget", "market", "harbour", "monkey", "purple", "dinner"))

    noise = F.sha2(F.col("id").cast("string"), 512)
    mixed = F.regexp_replace(F.base64(F.unhex(noise)), "[^A-Za-z0-9]", "")
    digits = number(1, 100_000).cast("string")
    host = F.concat(noun(2), F.lit(".example.com/"))
    shapes = {
        "mixed": F.left(mixed, 20 + number(3, 24)), "hex32": F.left(noise, F.lit(32)), "hex40": F.left(noise, 34 + number(4, 7)),
        "hex64": F.left(noise, F.lit(64)), "phrase": F.concat(noun(5), noun(6), noun(7), noun(8)),
        "short": F.concat(noun(5), F.left(digits, 1 + number(7, 4)), pick(6, ("", "", "!"))),
        "access": F.concat(F.lit("//"), F.left(noise, F.lit(40))),
        "hook": F.concat(F.lit("//"), pick(9, ("hooks.", "webhook.", "api.")), host, noun(5), F.lit("/T"), digits,
                         F.lit("/"), F.left(mixed, 20 + number(3, 16))),
        "article": F.concat(F.lit("//www."), host, F.lit("2024/"), noun(5), F.lit("-"), noun(6), F.lit("-"), digits),
        "image": F.concat(F.lit("//img."), host, F.left(noise, F.lit(32)), F.lit(".jpg")),
        "file": F.concat(noun(5), F.lit("_"), pick(6, DICTIONARY), F.lit("_"), pick(7, DICTIONARY), F.lit("_"), digits,
                         pick(8, (".txt", ".jpg", ".pdf"))),
        "slug": F.concat_ws("-", noun(5), pick(6, DICTIONARY), pick(7, DICTIONARY), digits),
        "word": pick(5, ("required", "optional", "forgotten", "string", "please", "between", "minimum", "nothing")),
        "call": F.concat(pick(5, ("config.get(", "getpass(", "os.environ[", "${", "read_")), noun(6), pick(7, (")", "]", "}"))),
        "column": F.concat(noun(5), F.lit("_"), noun(6)),
    }
    places = F.array(*[F.struct(F.lit(before).alias("before"), F.lit(shape).alias("shape"), F.lit(after).alias("after"),
                                F.lit(float(label)).alias("label")) for before, shape, after, label in PLACES])
    values = F.create_map(*[x for shape, value in shapes.items() for x in (F.lit(shape), value)])
    return (spark.range(rows).withColumn("place", F.element_at(places, number(10, len(PLACES)) + 1))
            .select(pick(11, ("src", "config", "notes", "web", "tests")).alias("path"),
                    F.concat(noun(12), F.lit(" "), noun(13), F.lit(" "), "place.before").alias("before"),
                    F.element_at(values, F.col("place.shape")).alias("candidate"), "place.after", "place.label"))


def train_forest(findings: DataFrame) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings (``label`` 1 for a credential, 0 for a look-alike)."""
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        with_features(findings.where("label is not null and candidate is not null")))
    return RandomForestClassifier(numTrees=24, maxDepth=7, seed=3).fit(rows.select("features", "label"))


def text_key(text: Column) -> Column:
    """Tells texts apart where ``doc_id`` is missing or repeated."""
    return F.xxhash64(text.cast("string"))


def candidates(documents: DataFrame, path: str) -> DataFrame:
    """Every token of every text that looks like a credential, with the text around it."""
    marked = F.regexp_replace("text", CANDIDATE, f"{_MARK}$0{_END}")
    parts = F.filter(F.split(F.concat(F.lit(_END), marked), f"[{_MARK}]"), lambda x: x.isNotNull())
    pieces = F.transform(F.slice(parts, 2, F.size(parts)), lambda x, i: F.struct(
        F.right(F.element_at(F.split(F.element_at(parts, i + 1), _END), -1), F.lit(CONTEXT)).alias("before"),
        F.substring_index(x, _END, 1).alias("candidate"),
        F.left(F.element_at(F.split(x, _END), 2), F.lit(CONTEXT)).alias("after")))
    texts = documents.select("doc_id", text_key(F.col("text")).alias("text_key"),
                             F.col(path).cast("string").alias("path"),
                             F.translate(F.col("text").cast("string"), _MARK + _END, "").alias("text"))
    return (texts.where(F.col("text").rlike(CANDIDATE))
            .select("doc_id", "text_key", "path", F.explode(pieces).alias("found"))
            .select("doc_id", "text_key", "path", "found.*"))


def find_secrets(documents: DataFrame, labelled: DataFrame | None = None, path: str = "source",
                 least: float = 0.5) -> DataFrame:
    """Credentials that stand in the documents' texts.

    Returns a row for each place: ``doc_id``, ``path`` (the column that tells where a document comes
    from), ``before`` and ``after`` (text around it), ``candidate``, ``probability``, at least
    ``least``, and ``text_key`` (a hash of the text).  ``labelled`` are reviewed findings to train on; without them
    :func:`training_findings` serves.  Null and empty texts hold none; repeated rows each give their own.
    """
    labelled = training_findings(documents.sparkSession) if labelled is None else labelled
    found = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        with_features(candidates(documents, path)))
    scored = train_forest(labelled).transform(found)
    return (scored.withColumn("probability", vector_to_array("probability")[1]).where(F.col("probability") >= least)
            .select("doc_id", "path", "before", "candidate", "after", "probability", "text_key"))


def redact(documents: DataFrame, secrets: DataFrame, by: str = "<secret>") -> DataFrame:
    """The documents, with their columns as they are, after replacing each found credential.

    Credentials go with the text they were found in, so documents without an id are cleaned too.
    A longer credential is replaced before one that is a part of it.
    """
    found = F.struct((-F.length("candidate")).alias("order"), "candidate")
    tokens = durable(secrets.groupBy(F.col("text_key").alias("_secret_text"))
                     .agg(F.sort_array(F.collect_set(found)).alias("_secrets")))
    text = F.aggregate("_secrets", F.col("text"), lambda text, token: F.replace(text, token["candidate"], F.lit(by)))
    return (documents.join(broadcast_if_small(tokens), text_key(F.col("text")) == F.col("_secret_text"), "left")
            .withColumn("text", F.coalesce(text, "text")).select(*documents.columns))
