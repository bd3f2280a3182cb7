"""Chat formatting: recover who speaks in raw transcripts and render canonical turns.

A hidden Markov model reads a transcript line by line. Its states are the roles; what it
sees of a line is the speaker marker, if any, and simple features of the text. Viterbi
finds the likeliest roles, so that a missing or misleading marker is outvoted by the lines
around it, and every line is rendered under its role.

A long transcript is read in stretches. Each is first summed up by its best score from any
role before it to any role at its end. Those few numbers give the roles at all seams of the
likeliest path through the whole transcript, and between them each stretch is solved alone.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# Names that transcripts put before a turn, by role.
SPEAKERS = {
    "system": "system instruction instructions".split(),
    "user": "user human customer question q".split(),
    "assistant": "assistant ai bot model answer a".split(),
}
MARKER = re.compile(r"^\s*(?:#+\s*|\[|<\|?|\*\*)?(" + "|".join(w for ws in SPEAKERS.values() for w in ws) + r")(?:\]|\|?>|\*\*)?\s*[:>\]]\s*", re.I)
PIECES = 256  # pieces of a transcript that are read together

_OF = {name: i for i, role in enumerate(ROLES) for name in SPEAKERS[role]}
NOBODY = len(ROLES)  # stands for the role before the first line
# Log-probabilities: an unmarked or a marked line's role after each role and after NOBODY;
# a marker naming the role or another one; a question and a long line by role.
STAY = np.log([[0.90, 0.08, 0.02], [0.01, 0.90, 0.09], [0.01, 0.09, 0.90], [0.3, 0.6, 0.1]])
TURN = np.log([[0.10, 0.85, 0.05], [0.02, 0.08, 0.90], [0.02, 0.90, 0.08], [0.3, 0.6, 0.1]])
NAMED, MISNAMED = np.log(0.97), np.log(0.015)
QUESTION = np.log([0.02, 0.30, 0.08])
LONG = np.log([0.30, 0.35, 0.60])


@cache
def _scores(named: int | None, question: bool, long: bool) -> np.ndarray:
    seen = np.zeros(3) if named is None else np.where(np.arange(3) == named, NAMED, MISNAMED)
    seen = seen + (QUESTION if question else np.log1p(-np.exp(QUESTION)))
    seen = seen + (LONG if long else np.log1p(-np.exp(LONG)))
    return (STAY if named is None else TURN) + seen


def _steps(line: str) -> np.ndarray:
    """The score of a line in each role (columns) after each role before it (rows)."""
    marker = MARKER.match(line)
    return _scores(_OF[marker[1].lower()] if marker else None, line.rstrip().endswith("?"), len(line) > 200)


def viterbi(lines: list[str], before: int = NOBODY, last: int | None = None) -> list[int]:
    """The likeliest role of each line, given the role before them and, if known, the last one."""
    score, back = None, []
    for line in lines:
        steps = _steps(line)
        if score is None:
            score = steps[before]
        else:
            steps = score[:, None] + steps[:NOBODY]
            back.append(steps.argmax(axis=0))
            score = steps.max(axis=0)
    path = [int(score.argmax()) if last is None else last] if lines else []
    for came in reversed(back):
        path.append(int(came[path[-1]]))
    return path[::-1]


def _sum_up(lines: list[str]) -> np.ndarray:
    """The best score of all lines together, by the role before them and the last one."""
    best = _steps(lines[0])
    for line in lines[1:]:
        best = (best[:, :, None] + _steps(line)[:NOBODY]).max(axis=1)
    return best


def _seams(sums: list[np.ndarray]) -> list[int]:
    """The last role of each stretch on the likeliest path through all of them."""
    scores = [sums[0][NOBODY]]
    for best in sums[1:]:
        scores.append((scores[-1][:, None] + best[:NOBODY]).max(axis=0))
    roles = [int(scores[-1].argmax())]
    for score, best in zip(scores[-2::-1], sums[:0:-1]):
        roles.append(int((score + best[:NOBODY, roles[-1]]).argmax()))
    return roles[::-1]


def _lines(group: pd.DataFrame) -> list[tuple[int, str]]:
    """The lines of a stretch in order, each with its piece."""
    group = group.sort_values(["piece", "text"])
    return [(p, line) for p, text in zip(group.piece, group.text) for line in text.split("\n") if line.strip()]


def _ends(rows: DataFrame) -> DataFrame:
    """For each stretch of the transcripts that have several: the role before it and its last one."""
    def sum_up(group: pd.DataFrame) -> pd.DataFrame:
        lines = [line for _, line in _lines(group)]
        best = [_sum_up(lines).ravel()] if lines else []
        return pd.DataFrame({"conv_id": group.conv_id[: len(best)], "stretch": group.stretch[: len(best)], "best": best})

    def join_up(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("stretch")
        last = _seams([best.reshape(NOBODY + 1, NOBODY) for best in group.best])
        return group[["conv_id", "stretch"]].assign(before=[NOBODY, *last[:-1]], last=last)

    # At most one transcript for each PIECES rows is long, so their ids are few.
    long = rows.where("stretch > 0").select(F.col("conv_id").alias("long_id")).distinct()
    several = rows.join(F.broadcast(long), F.col("conv_id").eqNullSafe(F.col("long_id")), "left_semi")
    sums = several.groupBy("conv_id", "stretch").applyInPandas(sum_up, "conv_id long, stretch long, best array<double>")
    return sums.groupBy("conv_id").applyInPandas(join_up, "conv_id long, stretch long, before int, last int")


def format_chats(pieces: DataFrame) -> DataFrame:
    """Render raw transcripts as canonical turns.

    ``pieces`` needs conv_id, piece (its number in the transcript, from 0, without large
    gaps) and text (one or more lines). Returns a row for each piece and run of lines of one
    role in it: conv_id, piece, part, role, text (without markers) and rendered
    (``<|role|>`` and the text). Null and blank pieces give no rows; rows without a number
    count as piece 0. Long transcripts are read in stretches of PIECES pieces, so that no task
    holds a whole one; the roles are those of the likeliest path through all of it.
    """
    rows = pieces.select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("piece").cast("long"), F.lit(0)).alias("piece"), F.col("text").cast("string")
    ).where("trim(text) != ''")
    rows = rows.withColumn("stretch", F.floor(F.col("piece") / PIECES))
    ends = _ends(rows).select(F.col("conv_id").alias("long_id"), F.col("stretch").alias("part"), "before", "last")
    same = F.col("conv_id").eqNullSafe(F.col("long_id")) & (F.col("stretch") == F.col("part"))
    rows = rows.join(F.broadcast(ends), same, "left").drop("long_id", "part")

    def render(group: pd.DataFrame) -> pd.DataFrame:
        lines, before, last = _lines(group), group.before.iloc[0], group["last"].iloc[0]
        ends = () if pd.isna(last) else (int(before), int(last))
        out: list[list] = []
        for (piece, line), role in zip(lines, viterbi([line for _, line in lines], *ends)):
            line = MARKER.sub("", line, count=1)
            if out and out[-1][0] == piece and out[-1][2] == ROLES[role]:
                out[-1][3] += "\n" + line
            else:
                out.append([piece, out[-1][1] + 1 if out and out[-1][0] == piece else 0, ROLES[role], line])
        frame = pd.DataFrame(out, columns=["piece", "part", "role", "text"])
        return frame.assign(conv_id=group.conv_id.iloc[0], rendered="<|" + frame.role + "|>\n" + frame.text)[
            ["conv_id", "piece", "part", "role", "text", "rendered"]
        ]

    return rows.groupBy("conv_id", "stretch").applyInPandas(
        render, "conv_id long, piece long, part int, role string, text string, rendered string"
    )
