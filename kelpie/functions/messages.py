"""Parsing of captured HTTP requests, form bodies and game state messages.

All native Spark expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CRLF = "\r\n"

FORM_FIELDS = ("key", "issue", "status", "assignee", "metadata")

STATE_SCHEMA = ("local array<struct<v: array<double>, r: array<double>, rt: double, thrustOn: int>>, "
                "global struct<id: int, p: array<double>, r: double>")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def request_parts(request: Column | str) -> Column:
    """Struct of method, version, content_length and body of a raw request.

    The request line is split on single spaces (three parts give method and
    version).  ``content_length`` is the number after ``Content-Length:`` in
    the headers; ``body`` is the text after the first empty line, cut to that
    many characters, and empty without the header or without such text.
    """
    req = _c(request)
    line = F.substring_index(req, CRLF, 1)
    parts = F.split(line, " ")
    three = F.size(parts) == 3
    blank = F.instr(req, CRLF + CRLF)
    head = F.when(blank > 0, F.substring(req, 1, blank - 1)).otherwise(req)
    header = F.regexp_extract(head, r"(?:^|\r\n)Content-Length:([^\r\n]*)", 1)
    length = F.when(head.rlike(r"(?:^|\r\n)Content-Length:"), F.trim(header).try_cast("int"))
    rest = F.when(blank > 0, req.substr(blank + 4, F.length(req)))
    body = F.when(length.isNull() | rest.isNull(), F.lit("")).otherwise(
        F.coalesce(rest.substr(F.lit(1), F.greatest(length, F.lit(0))), F.lit("")))
    method = F.when(three, F.get(parts, 0))
    return F.struct(method.alias("method"), F.when(three, F.get(parts, 2)).alias("version"),
                    length.alias("content_length"), body.alias("body"),
                    F.when(method == "POST", F.lit(302)).otherwise(F.lit(200)).alias("status"))


def _decode(field: Column) -> Column:
    """Form decoding: ``+`` is a space and ``%XX`` bytes are UTF-8; a field
    with a malformed escape keeps its text with ``+`` as space."""
    return F.coalesce(F.try_url_decode(field), F.regexp_replace(field, r"\+", " "))


def form_value(fields: Column, name: str) -> Column:
    """Value of the last decoded field starting with ``name=``, else null."""
    matches = F.filter(fields, lambda f: f.startswith(name + "="))
    last = F.get(matches, F.size(matches) - 1)
    return last.substr(F.lit(len(name) + 2), F.length(last))


def decode_form(body: Column | str) -> Column:
    """Struct of key (int, -1 when absent, null when not a number) and the
    issue, status, assignee and metadata texts ('' when absent).

    The body is split on ``&`` before decoding, so an encoded ``&`` stays
    inside its value; when a name repeats, the last field wins.
    """
    fields = F.transform(F.split(_c(body), "&"), _decode)
    key_text = form_value(fields, "key")
    key = F.when(key_text.isNull(), F.lit(-1)).otherwise(key_text.try_cast("int"))
    cols = [key.alias("key")]
    for name in FORM_FIELDS[1:]:
        cols.append(F.coalesce(form_value(fields, name), F.lit("")).alias(name))
    return F.struct(*cols)


def is_json_object(text: Column | str) -> Column:
    """True when the whole text is one JSON object.

    The parser stops at the object's closing brace, so the text is also read
    as the only element of an array and as the only value of an object: what
    follows the brace breaks one of them."""
    text = _c(text)
    alone = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1)
    return F.json_object_keys(text).isNotNull() & F.coalesce(alone, F.lit(False))


def state_message(payload: Column | str) -> Column:
    """Struct of a state message's own state (first element of ``local``)
    and optional new target (``global``); ``valid`` is false, and every field
    null, unless the payload is a JSON object with a non-empty ``local``."""
    payload = _c(payload)
    parsed = F.from_json(payload, STATE_SCHEMA)
    valid = F.coalesce(is_json_object(payload) & (F.size(parsed["local"]) > 0), F.lit(False))
    first = F.get(parsed["local"], 0)
    g = parsed["global"]

    def when_valid(col: Column) -> Column:
        return F.when(valid, col)

    return F.struct(
        valid.alias("valid"),
        when_valid(F.get(first["v"], 0)).alias("vx"), when_valid(F.get(first["v"], 1)).alias("vy"),
        when_valid(F.get(first["r"], 0)).alias("x"), when_valid(F.get(first["r"], 1)).alias("y"),
        when_valid(first["rt"]).alias("rt"), when_valid(first["thrustOn"]).alias("thrust_on"),
        when_valid(g["id"]).alias("target_id"), when_valid(F.get(g["p"], 0)).alias("target_x"),
        when_valid(F.get(g["p"], 1)).alias("target_y"), when_valid(g["r"]).alias("target_r"))
