"""Chat formatting of conversations that come in many record layouts.

Every record is a variant value.  A fingerprint of its nested field paths
selects a declarative mapping that turns the record into canonical turns, which
a template then marks up.  Control strings inside texts are escaped reversibly,
so no text can open or close a turn, and the output can be read back exactly.
All of it is Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|nl|>"

_TURN = "struct<role:string,text:string>"


@dataclass(frozen=True)
class Layout:
    """A record layout: its field paths as ``schema_of_variant`` prints them without types, and its turns in SQL."""

    name: str
    paths: str
    turns: str


def _single(name: str, fields: tuple[str, ...], user: str, assistant: str) -> Layout:
    """A layout of top-level text fields that make one exchange."""
    value = "coalesce(variant_get(record, '$.{}', 'string'), '')".format
    turns = ", ".join(f"named_struct('role', '{role}', 'text', {text.format(*map(value, fields))})" for role, text in (("user", user), ("assistant", assistant)))
    return Layout(name, f"OBJECT<{', '.join(sorted(fields))}>", f"array({turns})")


def _list(name: str, role: str, text: str, other: tuple[str, ...] = ()) -> Layout:
    """A layout whose field ``name`` lists the turns; common names of speakers become roles."""
    items = f"variant_get(record, '$.{name}', 'array<struct<`{role}`:string,`{text}`:string>>')"
    known = f"CASE x.`{role}` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE coalesce(x.`{role}`, '') END"
    return Layout(name, f"OBJECT<{name}: ARRAY<OBJECT<{', '.join(sorted((role, text, *other)))}>>>",
                  f"transform({items}, x -> named_struct('role', {known}, 'text', coalesce(x.`{text}`, '')))")


LAYOUTS = (
    _single("prompt_completion", ("prompt", "completion"), "{0}", "{1}"),
    _single("prompt_response", ("prompt", "response"), "{0}", "{1}"),
    _single("question_answer", ("question", "answer"), "{0}", "{1}"),
    _single("instruction", ("instruction", "output"), "{0}", "{1}"),
    _single("instruction_input", ("instruction", "input", "output"), "concat_ws('\\n\\n', {0}, nullif({1}, ''))", "{2}"),
    _list("messages", "role", "content"),
    _list("conversations", "from", "value"),
    _list("turns", "role", "text"),
)


def fingerprint(paths: Column) -> Column:
    """Hash of a record's nested field paths."""
    return F.xxhash64(paths)


def field_paths(record: Column) -> Column:
    """Nested field paths of a variant record, without the types of its values."""
    return F.regexp_replace(F.schema_of_variant(record), r": [A-Z]+(\([0-9, ]*\))?(?=[,>])", "")


def canonical(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout`` and ``turns`` (role and text) read from the variant column ``record``.

    A record of no known layout, or null, has a null layout and no turns.  A
    null role or text counts as empty.
    """
    marked = records.withColumn("fingerprint", fingerprint(field_paths(F.col("record"))))
    layout, turns = F.lit(None).cast("string"), F.expr(f"cast(array() as array<{_TURN}>)")
    for known in layouts:
        here = F.col("fingerprint") == fingerprint(F.lit(known.paths))
        layout = F.when(here, F.lit(known.name)).otherwise(layout)
        turns = F.when(here, F.expr(f"cast({known.turns} as array<{_TURN}>)")).otherwise(turns)
    return marked.withColumn("layout", layout).withColumn("turns", turns).drop("fingerprint")


def escaped(text: Column) -> Column:
    r"""``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` or a lambda in it reads it."""
    return F.transform(F.array(value), use)[0]


def formatted(records: DataFrame) -> DataFrame:
    """``records`` with the marked-up text of their ``turns`` and the spans that training should learn from.

    ``loss_spans`` holds start and length, in code points of ``formatted``, of
    every assistant text.
    """
    close = END + "\n"
    parts = F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), escaped(t["text"]).alias("body"),
        F.concat(F.lit(START), F.replace(escaped(t["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n")).alias("head")))

    def marked(parts: Column) -> Column:
        none = F.expr("named_struct('at', 0, 'starts', cast(array() as array<int>))")
        starts = F.aggregate(parts, none, lambda sum, p: F.struct(
            (sum["at"] + F.char_length(p["head"]) + F.char_length(p["body"]) + len(close)).alias("at"),
            F.array_append(sum["starts"], sum["at"] + F.char_length(p["head"])).alias("starts")), lambda sum: sum["starts"])
        spans = F.zip_with(parts, starts, lambda p, start: F.struct(start.alias("start"), F.char_length(p["body"]).alias("length"), p["role"].alias("role")))
        return F.struct(
            F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(close))), "").alias("formatted"),
            F.transform(F.filter(spans, lambda s: s["role"] == "assistant"), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("loss_spans"))

    return (records.withColumn("marked", once(parts, marked))
            .withColumns({"formatted": F.col("marked.formatted"), "loss_spans": F.col("marked.loss_spans")}).drop("marked"))


def read_back(text: Column) -> Column:
    """The turns of a formatted text."""
    pieces = F.slice(F.split(text, r"<\|im_start\|>"), F.lit(2), F.lit(1 << 30))
    return F.transform(pieces, lambda p: F.struct(
        unescaped(F.replace(F.substring_index(p, "\n", 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
        unescaped(F.substr(p, F.instr(p, F.lit("\n")) + 1, F.length(p) - F.instr(p, F.lit("\n")) - len(END) - 1)).alias("text")))


def learned_text(text: Column, spans: Column) -> Column:
    """What the loss spans of a formatted text cover, unescaped and joined."""
    return once(F.struct(text.alias("text"), spans.alias("spans")), lambda x: F.array_join(
        F.transform(x["spans"], lambda s: unescaped(F.substr(x["text"], s["start"] + 1, s["length"]))), ""))


def turn_records(rows: DataFrame) -> DataFrame:
    """One record per ``conv_id`` from a table with a row per turn, ordered by turn; repeated rows are repeated turns."""
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return (rows.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.to_variant_object(F.struct(F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))).alias("record")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Every conversation of a table with a row per turn, formatted for chat training."""
    return formatted(canonical(turn_records(rows))).drop("record")


def conversation_digests(chats: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, taken from what reading them back gives."""
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    lines = F.array_join(F.transform("found", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.withColumn("found", read_back(F.col("formatted"))).withColumn("learned", learned)
            .select("conv_id", F.size("found").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars"), "layout"))
