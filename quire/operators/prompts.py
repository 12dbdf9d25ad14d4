"""Prompt and model-response tables: chat histories and requests, rendered
prompts, anchored excerpts, delimited record parsing, embedded JSON
extraction, report sources and skip-bigram overlap scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.text import split_ws
from quire.sources.tables import first_by

# Tag enclosing the record block of each non-summary task.
TASK_TAGS = {"risks": "risks", "controls": "controls", "test_procedures": "procedures"}

SUMMARY_TEMPLATE = "Summarize the following text:\n\n{text}"

_STRIP = "(?U)^\\s+|\\s+$"


def kept_turns(messages: DataFrame) -> DataFrame:
    """One row per (conv_id, turn): exact repeats collapse, roles lower-case,
    a regenerated turn keeps its latest text (ties: smallest text)."""
    m = messages.withColumn("role", F.lower("role"))
    return first_by(m, ["conv_id", "turn"], [-F.unix_micros("sent_ts"), F.col("text")])


def chat_history(messages: DataFrame) -> DataFrame:
    """Every kept turn with the ordered (role, text) list of earlier turns."""
    k = kept_turns(messages)
    w = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    return k.select(
        "conv_id", "turn", "role", "text",
        F.collect_list(F.struct("role", "text")).over(w).alias("history"),
    )


def chat_requests(history: DataFrame) -> DataFrame:
    """For each user turn the request: all earlier messages then the turn."""
    u = history.where(F.col("role") == "user")
    msgs = F.concat(
        F.transform("history", lambda h: F.struct(h["role"].alias("role"), F.coalesce(h["text"], F.lit("")).alias("content"))),
        F.array(F.struct(F.col("role").alias("role"), F.coalesce("text", F.lit("")).alias("content"))),
    )
    return u.select(
        "conv_id", "turn", (F.size("history") + 1).cast("int").alias("n_messages"),
        F.to_json(msgs).alias("request_json"),
    )


def render_user_message(text: Column, template: str = SUMMARY_TEMPLATE) -> Column:
    """struct(role 'user', content [struct(type 'text', text rendered)])."""
    before, after = template.split("{text}")
    rendered = F.concat(F.lit(before), text, F.lit(after))
    return F.struct(
        F.lit("user").alias("role"),
        F.array(F.struct(F.lit("text").alias("type"), rendered.alias("text"))).alias("content"),
    )


def tag_excerpts(responses: DataFrame) -> DataFrame:
    """(response_id, task, tag, excerpt) for non-summary responses."""
    tags = F.create_map(*[x for k, v in TASK_TAGS.items() for x in (F.lit(k), F.lit(v))])
    r = responses.where(F.col("task") != "summary").withColumn("tag", tags[F.col("task")])
    r = r.withColumn("_p", F.expr("locate(concat('<', tag, '>'), response)"))
    r = r.withColumn("_e", F.expr("locate(concat('</', tag, '>'), response, _p + 1)"))
    excerpt = F.when(
        F.col("response").isNotNull() & (F.col("_p") > 0) & (F.col("_e") > 0),
        F.expr("substring(response, _p, _e - _p)"),
    )
    return r.select("response_id", "task", "tag", excerpt.alias("excerpt"))


def parse_records(excerpts: DataFrame) -> DataFrame:
    """Lines of each block as rows: ok records split into three fields,
    malformed lines kept with ok false; missing blocks give one null row."""
    block = F.expr("substring(excerpt, length(tag) + 3)")
    lines = F.filter(
        F.transform(F.split(block, "\n"), lambda l: F.regexp_replace(l, _STRIP, "")), lambda l: l != ""
    )
    with_lines = excerpts.select(
        "response_id", "task", F.when(F.col("excerpt").isNotNull(), lines).alias("_lines")
    )
    missing = with_lines.where(F.col("_lines").isNull()).select(
        "response_id", "task", F.lit(None).cast("int").alias("line_no"), F.lit(False).alias("ok"),
        *[F.lit(None).cast("string").alias(c) for c in ("field_a", "field_b", "field_c", "raw")],
    )
    rows = with_lines.where(F.col("_lines").isNotNull()).select(
        "response_id", "task", F.posexplode("_lines").alias("line_no", "raw")
    )
    parts = F.transform(F.split(F.expr("substring(raw, 2)"), ":::"), lambda x: F.regexp_replace(x, _STRIP, ""))
    rows = rows.withColumn("_p", parts)
    ok = F.col("raw").startswith("-") & (F.size("_p") == 3) & F.forall("_p", lambda x: x != "")
    parsed = rows.select(
        "response_id", "task", F.col("line_no").cast("int").alias("line_no"), ok.alias("ok"),
        *[F.when(ok, F.element_at("_p", i + 1)).alias(c) for i, c in enumerate(("field_a", "field_b", "field_c"))],
        "raw",
    )
    return parsed.unionByName(missing)


#: Parts of an article's report: column and the task whose responses fill it.
REPORT_PARTS = {"summary": "summary", "risks": "risks", "controls": "controls", "procedures": "test_procedures"}


def assemble_reports(articles: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per article: its latest usable response of each task, and the
    tasks that have none.  A summary is usable if it holds more than white
    space, any other response if at least one record can be read from it."""
    fields = F.struct("line_no", F.struct("field_a", "field_b", "field_c").alias("r"))
    records = (
        parse_records(tag_excerpts(responses)).where("ok").groupBy("response_id")
        .agg(F.transform(F.array_sort(F.collect_list(fields)), lambda x: x["r"]).alias("records"))
    )
    usable = F.when(F.col("task") == "summary", F.col("response").rlike("(?U)\\S")).otherwise(F.col("records").isNotNull())
    found = responses.join(records, "response_id", "left").where(usable)
    answer = F.struct("created_ts", "response_id", F.when(F.col("task") == "summary", F.col("response")).alias("text"), "records")
    latest = found.groupBy("article_uuid").agg(
        *[F.max(F.when(F.col("task") == task, answer)).alias(f"_{part}") for part, task in REPORT_PARTS.items()]
    )
    none = F.array().cast("array<struct<field_a:string,field_b:string,field_c:string>>")
    return articles.select("article_uuid").distinct().join(latest, "article_uuid", "left").select(
        "article_uuid",
        F.col("_summary.text").alias("summary"),
        *[F.coalesce(f"_{p}.records", none).alias(p) for p in REPORT_PARTS if p != "summary"],
        F.array_compact(F.array(*[F.when(F.col(f"_{p}").isNull(), task) for p, task in REPORT_PARTS.items()])).alias("missing"),
    )


RESPONSE_JSON_SCHEMA = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("summary_len", T.LongType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("meta", T.StructType([
        T.StructField("lang", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ])),
])


def flatten_struct(col: str, schema: T.StructType, sep: str = "_") -> list[Column]:
    """Leaf fields of a struct column named by their path joined by ``sep``."""
    out: list[Column] = []

    def walk(prefix: str, path: str, st: T.StructType):
        for f in st.fields:
            if f.name.startswith("_"):
                continue
            p = f"{path}.`{f.name}`"
            name = f"{prefix}{sep}{f.name}" if prefix else f.name
            if isinstance(f.dataType, T.StructType):
                walk(name, p, f.dataType)
            else:
                out.append(F.col(p).alias(name))

    walk("", col, schema)
    return out


def extract_json(responses: DataFrame) -> DataFrame:
    """The JSON object between the first '{' and the last '}' of each
    response, parsed and flattened; anything but one valid object gives valid
    false.  A field of another type than expected is null."""
    cand = F.regexp_extract(F.coalesce("response", F.lit("")), "(?s)\\{.*\\}", 0)
    parsed = F.from_json(cand, RESPONSE_JSON_SCHEMA)
    # The parser stops after a first object; in brackets, whatever follows it counts too.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("_c"), F.lit("]")))
    r = responses.select("response_id", cand.alias("_c"), parsed.alias("j"))
    valid = (F.col("_c") != "") & whole.isNotNull() & F.try_variant_get(whole, "$[1]", "variant").isNull()
    r = r.withColumn("valid", valid).withColumn("j", F.when(F.col("valid"), F.col("j")))
    return r.select("response_id", "valid", *flatten_struct("j", RESPONSE_JSON_SCHEMA))


def head_tail(text: Column, n: int) -> Column:
    """Texts longer than ``n`` characters become their first n/2 followed
    by their last n/2 characters."""
    half = n // 2
    return F.when(F.length(text) > n, F.concat(F.substring(text, 1, half), F.substring(text, -half, half))).otherwise(
        text
    )


def skip_bigrams(words: Column, max_gap: int = 4) -> Column:
    """Distinct ordered word pairs (i < j, j - i <= max_gap) joined by a
    tab, which never occurs inside a white-space token."""
    n = F.size(words)
    pairs = F.transform(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: F.transform(
            F.filter(F.sequence(F.lit(1), F.lit(max_gap)), lambda d: i + d < n),
            lambda d: F.concat(F.element_at(words, i + 1), F.lit("\t"), F.element_at(words, i + d + 1)),
        ),
    )
    return F.when(n >= 2, F.array_distinct(F.flatten(pairs))).otherwise(F.array().cast("array<string>"))


def set_f1(cand: Column, ref: Column) -> Column:
    o = F.size(F.array_intersect(cand, ref)).cast("double")
    p = o / F.size(cand)
    r = o / F.size(ref)
    return F.when(o > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def rouge_s_scores(pairs: DataFrame, cand_col: str, ref_col: str) -> DataFrame:
    """ROUGE-S and ROUGE-SU F1 of candidate vs reference texts (precision
    over the candidate, recall over the reference)."""
    cw = split_ws(F.lower(cand_col))
    rw = split_ws(F.lower(ref_col))
    p = pairs.withColumn("_cw", cw).withColumn("_rw", rw)
    p = p.withColumn("_cs", skip_bigrams(F.col("_cw"))).withColumn("_rs", skip_bigrams(F.col("_rw")))
    su_c = F.array_union(F.col("_cs"), F.array_distinct("_cw"))
    su_r = F.array_union(F.col("_rs"), F.array_distinct("_rw"))
    return p.withColumn("rouge_s", set_f1(F.col("_cs"), F.col("_rs"))).withColumn("rouge_su", set_f1(su_c, su_r))
