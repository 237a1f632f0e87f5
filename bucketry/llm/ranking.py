"""The highest scores of many rows at once, with ties to the smaller id."""

from __future__ import annotations

import numpy as np

LOWEST = np.iinfo(np.int64).min  # the score of what is no candidate
NO_LIMIT = (LOWEST + 1, np.iinfo(np.int64).max)


class Leaders:
    """The ``k`` best (score, id) of each row; scores and ids are 64-bit integers.

    Each row starts from a limit, a (score, id) that a candidate has to beat:
    by a higher score, or by a smaller id at the same score.
    """

    def __init__(self, k: int, limit_scores: np.ndarray, limit_ids: np.ndarray):
        self.limits = limit_scores[:, None], limit_ids[:, None]
        self.scores, self.ids = np.repeat(self.limits[0], k, axis=1), np.repeat(self.limits[1], k, axis=1)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Candidates ``ids`` with one line of ``scores`` for each of ``rows``."""
        last, last_id = self.scores[rows, -1:], self.ids[rows, -1:]
        beats = ((scores > last) | (scores == last) & (ids < last_id)).any(axis=1)
        if beats.any():
            rows = rows[beats]
            scores = np.concatenate([self.scores[rows], scores[beats]], axis=1)
            ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
            # ~x falls as x rises, and unlike -x it never overflows.
            first = np.lexsort((ids, ~scores), axis=1)[:, :self.scores.shape[1]]
            self.scores[rows], self.ids[rows] = (np.take_along_axis(x, first, axis=1) for x in (scores, ids))

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, id, score) of all that beat their row's limit."""
        limit, limit_id = self.limits
        row, place = np.nonzero((self.scores > limit) | (self.scores == limit) & (self.ids < limit_id))
        return row, self.ids[row, place], self.scores[row, place]
