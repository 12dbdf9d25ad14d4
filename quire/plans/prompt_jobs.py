"""Prompt-table jobs: chat buffers and requests, rendered summary prompts,
report sources, and parsing of stored model responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from quire.operators import chunking
from quire.operators import prompts as pm
from quire.plans.text_jobs import articles
from quire.session import new_output_dir, write_and_read
from quire.sources.tables import read_table


def chat_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation turn with the ordered list of all earlier messages."""
    return pm.chat_history(read_table(spark, data_dir, "chat_messages"))


def chat_prompt_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user turn, the chat request of all earlier messages plus the new one."""
    return pm.chat_requests(chat_history_build(spark, data_dir))


def prompt_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """A summary request message per article chunk, ready to send to a model."""
    chunks = chunking.char_chunks(articles(spark, data_dir), "article_uuid", "text")
    msg = pm.render_user_message(F.col("text"))
    return chunks.select("article_uuid", "chunk", msg.alias("message")).withColumn(
        "request_json", F.to_json("message")
    )


def text_between_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tagged model response cut from its opening tag to the next closing tag."""
    return pm.tag_excerpts(read_table(spark, data_dir, "llm_responses")).select("response_id", "excerpt")


def llm_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record lines of tagged responses; written with malformed lines in
    their own (ok=false) partition, returned read back."""
    records = pm.parse_records(pm.tag_excerpts(read_table(spark, data_dir, "llm_responses")))
    stored = write_and_read(records, new_output_dir(spark, "response_records"), partition_by=["ok"])
    return stored.select(
        "response_id", "task", "line_no", F.col("ok").cast("boolean").alias("ok"), "field_a", "field_b", "field_c", "raw"
    )


def response_json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON object embedded in each model response, parsed and flattened."""
    return pm.extract_json(read_table(spark, data_dir, "llm_responses"))


def rouge_skip_bigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROUGE-S and ROUGE-SU F1 between each summary response and its article."""
    r = read_table(spark, data_dir, "llm_responses").where(
        (F.col("task") == "summary") & F.col("response").isNotNull()
    )
    a = articles(spark, data_dir).select("article_uuid", F.col("text").alias("article_text"))
    scored = pm.rouge_s_scores(r.join(a, "article_uuid"), "response", "article_text")
    return scored.select("response_id", "rouge_s", "rouge_su")


# Prompts of the three report stages; each answer is a tagged block of
# "- a ::: b ::: c" lines.
RISK_TEMPLATE = (
    "List the risks the report below describes, inside <risks></risks>, one per line as "
    "'- risk ::: description ::: severity'.\n\n{text}"
)
CONTROL_TEMPLATE = (
    "For the risk below, list controls inside <controls></controls>, one per line as "
    "'- control ::: risk ::: owner'.\n\n{text}"
)
PROCEDURE_TEMPLATE = (
    "For the control below, list test procedures inside <procedures></procedures>, one per line as "
    "'- procedure ::: control ::: evidence'.\n\n{text}"
)


def _stage_answers(requests: DataFrame, answers: DataFrame, task: str, stage: str) -> DataFrame:
    """Parsed answer lines of one stage per article, with the number of
    requests the stage sent for that article."""
    n_req = requests.groupBy("article_uuid").agg(F.count("*").alias("n_requests"))
    recs = pm.parse_records(pm.tag_excerpts(answers.where(F.col("task") == task)))
    owned = answers.select("response_id", "article_uuid").join(recs, "response_id")
    return n_req.join(owned, "article_uuid").select(
        "article_uuid", F.lit(stage).alias("stage"), "n_requests", "response_id", "line_no", "ok",
        "field_a", "field_b", "field_c",
    )


def risk_report_tables(sources: DataFrame, answers: DataFrame, out_dir: str) -> DataFrame:
    """Three chained request/answer stages per article: risks from the
    report text, controls per risk, test procedures per control.

    ``sources``: (article_uuid, text). ``answers``: the model's answers
    (response_id, article_uuid, task, response) with task risks, controls or
    test_procedures.  Each stage's requests are rendered from the parsed
    answers of the stage before; each stage's answer table is written under
    ``out_dir`` and the union is returned read back.
    """
    risk_req = sources.select("article_uuid", pm.render_user_message(F.col("text"), RISK_TEMPLATE).alias("message"))
    risks = write_and_read(_stage_answers(risk_req, answers, "risks", "risks"), f"{out_dir}/risks")
    per_risk = risks.where("ok").select(
        "article_uuid", F.concat_ws(" ::: ", "field_a", "field_b", "field_c").alias("text"))
    control_req = per_risk.select("article_uuid", pm.render_user_message(F.col("text"), CONTROL_TEMPLATE).alias("message"))
    controls = write_and_read(_stage_answers(control_req, answers, "controls", "controls"), f"{out_dir}/controls")
    per_control = controls.where("ok").select(
        "article_uuid", F.concat_ws(" ::: ", "field_a", "field_b", "field_c").alias("text"))
    proc_req = per_control.select(
        "article_uuid", pm.render_user_message(F.col("text"), PROCEDURE_TEMPLATE).alias("message"))
    procedures = write_and_read(
        _stage_answers(proc_req, answers, "test_procedures", "procedures"), f"{out_dir}/procedures")
    return risks.unionByName(controls).unionByName(procedures)


def risk_report_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk, control and procedure answer tables per article, from the
    whole article texts and the stored model answers."""
    sources = articles(spark, data_dir).select("article_uuid", "text")
    answers = read_table(spark, data_dir, "llm_responses").where(F.col("article_uuid").isNotNull())
    return risk_report_tables(sources, answers, new_output_dir(spark, "risk_report"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, used by the tests
# ---------------------------------------------------------------------------

TEXT_BETWEEN_ANCHORS_SQL = """
WITH r AS (
  SELECT response_id, response,
         CASE task WHEN 'risks' THEN 'risks' WHEN 'controls' THEN 'controls'
                   WHEN 'test_procedures' THEN 'procedures' END AS tag
  FROM llm_responses WHERE task <> 'summary'),
p AS (SELECT *, strpos(response, '<' || tag || '>') AS s FROM r),
e AS (SELECT *, CASE WHEN s > 0 THEN strpos(substring(response, s + 1), '</' || tag || '>') ELSE 0 END AS rel FROM p)
SELECT response_id,
       CASE WHEN response IS NULL OR s IS NULL OR s = 0 OR rel = 0 THEN NULL ELSE substring(response, s, rel) END
       AS excerpt
FROM e
"""

CHAT_HISTORY_BUILD_SQL = """
WITH m AS (SELECT conv_id, turn, lower(role) AS role, text, sent_ts FROM chat_messages),
k AS (SELECT * FROM m QUALIFY row_number() OVER (
        PARTITION BY conv_id, turn ORDER BY sent_ts DESC, text ASC NULLS FIRST) = 1)
SELECT conv_id, turn, role, text,
       coalesce(list({'role': role, 'text': text}) OVER (
         PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), []) AS history
FROM k
"""
