"""Column functions for chess game records and API documents.

All are native Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Results a game record may end with: white win, black win, draw, unfinished.
RESULT_TOKENS = ("1-0", "0-1", "1/2-1/2", "*")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pgn_tag(pgn: Column | str, name: str) -> Column:
    """Value of the ``[Name "value"]`` tag pair, null when the tag is absent."""
    pgn = _c(pgn)
    return F.when(pgn.rlike(r'\[' + name + r'\s+"'),
                  F.regexp_extract(pgn, r'\[' + name + r'\s+"([^"]*)"\]', 1))


def time_class(control: Column | str) -> Column:
    """Time class of a TimeControl value.

    The base is the text before the first ``+``.  A base with ``/`` is daily;
    a non-numeric base gives null; otherwise under 180 s is bullet, under
    600 s blitz, over 3600 s standard and anything else rapid.
    """
    control = _c(control)
    base = F.substring_index(control, "+", 1)
    secs = base.try_cast("bigint")
    whole = base.rlike(r"^[0-9]+$")
    return (F.when(control.isNull(), F.lit(None).cast("string"))
            .when(base.contains("/"), F.lit("daily"))
            .when(~whole, F.lit(None).cast("string"))
            .when(secs < 180, F.lit("bullet"))
            .when(secs < 600, F.lit("blitz"))
            .when(secs > 3600, F.lit("standard"))
            .otherwise(F.lit("rapid")))


def encode_result(text: Column | str) -> Column:
    """Game result to a code: ``1-0`` is W, ``0-1`` is B, anything else D."""
    text = _c(text)
    return F.when(text == "1-0", "W").when(text == "0-1", "B").otherwise("D")


def decode_result(code: Column | str) -> Column:
    """Result code back to text: W is ``1-0``, B is ``0-1``, else ``1/2-1/2``."""
    code = _c(code)
    return F.when(code == "W", "1-0").when(code == "B", "0-1").otherwise("1/2-1/2")


def game_timestamp(date: Column | str, end_time: Column | str) -> Column:
    """Dotted date plus the first token of the end time; the zone is dropped."""
    text = F.concat_ws(" ", F.translate(_c(date), ".", "-"),
                       F.substring_index(F.trim(_c(end_time)), " ", 1))
    return text.try_cast("timestamp_ntz")


def null_if_empty(col: Column | str) -> Column:
    """Empty strings become null."""
    col = _c(col)
    return F.when(col != "", col)


def url_slug(url: Column | str) -> Column:
    """Last path segment of a URL, the join key between clubs and tournaments."""
    return F.substring_index(F.regexp_replace(_c(url), "/+$", ""), "/", -1)


def strip_tag_pairs(pgn: Column | str) -> Column:
    """Movetext of a record: the text left after removing all tag pairs."""
    return F.regexp_replace(_c(pgn), r'\[[A-Za-z0-9_]+\s+"[^"]*"\]', " ")


def strip_comments_and_variations(movetext: Column | str) -> Column:
    """Removes ``{...}`` comments, then parenthesised variations of any depth.

    The text is cut before each parenthesis; a piece counts if no variation
    is open after its parenthesis."""
    text = F.regexp_replace(_c(movetext), r"\{[^}]*\}", " ")

    def follow(state: Column, piece: Column) -> Column:
        step = F.when(piece.startswith("("), 1).when(piece.startswith(")"), -1).otherwise(0)
        depth = F.greatest(state["depth"] + step, F.lit(0))
        main = F.concat_ws(" ", state["main"], F.regexp_replace(piece, r"^[()]", ""))
        return F.struct(depth.alias("depth"), F.when(depth == 0, main).otherwise(state["main"]).alias("main"))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("main"))
    stripped = F.aggregate(F.split(text, r"(?=[()])"), start, follow, lambda state: state["main"])
    return F.when(F.instr(text, "(") > 0, stripped).otherwise(text)


def movetext_tokens(movetext: Column | str) -> Column:
    """White-space separated tokens of cleaned movetext (LF or CRLF alike)."""
    return F.filter(F.split(F.trim(_c(movetext)), r"\s+"), lambda t: t != "")


def starts_with_black(tokens: Column) -> Column:
    """True when the first token is a black move number such as ``1...``."""
    return F.coalesce(F.get(tokens, 0).rlike(r"^[0-9]+\.\.\."), F.lit(False))


def main_line_moves(tokens: Column) -> Column:
    """Move tokens: move numbers (``12.``, ``12...``) and a final result token
    removed; moves themselves are kept verbatim."""
    moves = F.filter(tokens, lambda t: ~t.rlike(r"^[0-9]+\.+$"))
    last = F.get(moves, F.size(moves) - 1)
    return F.when(last.isin(*RESULT_TOKENS), F.slice(moves, 1, F.greatest(F.size(moves) - 1, F.lit(0)))
                  ).otherwise(moves)


def pair_turns(moves: Column) -> Column:
    """Array of ``struct(turn, white_move, black_move)`` pairing moves 2t-1 and 2t."""
    n_turns = F.ceil(F.size(moves) / 2).cast("int")
    return F.when(n_turns > 0, F.transform(
        F.sequence(F.lit(1), n_turns),
        lambda t: F.struct(t.alias("turn"),
                           F.get(moves, t * 2 - 2).alias("white_move"),
                           F.get(moves, t * 2 - 1).alias("black_move")))
    ).otherwise(F.array().cast("array<struct<turn:int,white_move:string,black_move:string>>"))


def clocks_of_moves(pgn: Column | str) -> Column:
    """For each main-line move of a record, the seconds its player has left.

    That is the first comment ``{[%clk H:MM:SS]}`` after the move and before the
    next one, null without one; clocks in variations don't count.  Comments
    become marks, a clock with its time, which stay when variations go.
    """
    mark = "\x01"
    comment = r"\{(?:\[%clk (\d+:\d\d:\d\d(?:\.\d+)?)\]|[^}]*)\}"
    text = F.regexp_replace(strip_tag_pairs(pgn), comment, f" {mark}$1 ")
    tokens = movetext_tokens(strip_comments_and_variations(text))
    tokens = F.filter(tokens, lambda t: (t != mark) & ~t.rlike(r"^[0-9]+\.+$"))

    def seconds(clock: Column) -> Column:
        parts = F.split(F.substring(clock, 2, 20), ":")
        return F.when(clock.startswith(mark), F.get(parts, 0).cast("double") * 3600
                      + F.get(parts, 1).cast("double") * 60 + F.get(parts, 2).cast("double"))

    def moves(all_tokens: Column) -> Column:
        placed = F.transform(all_tokens, lambda t, i: F.struct(t.alias("move"), F.get(all_tokens, i + 1).alias("next")))
        return F.filter(placed, lambda p: ~p["move"].startswith(mark))

    # A one-element array holds the tokens, so that they are made once.
    found = F.get(F.transform(F.array(tokens), moves), 0)
    ends = F.get(found, F.size(found) - 1)["move"].isin(*RESULT_TOKENS)
    found = F.when(ends, F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0)))).otherwise(found)
    return F.transform(found, lambda p: seconds(p["next"]))
