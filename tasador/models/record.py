"""A persistent cache of completed fits, used to resume an interrupted training run."""

from __future__ import annotations

import hashlib
import json
from typing import Any

from tasador import publishing, storage
from tasador.models.training import NO_FOLD, TrainingSet

CacheEntry = dict[str, Any]


class FitCache:
    """Fit results for one training set, keyed by hyperparameter setting and held-out fold.

    Entries are stored under a hash of the rows, features and seed, so different data never gets a cache hit. Each
    entry is immutable and is committed after the tables that it references. If the training set has no ``record``
    folder, a temporary one is used until the application ends.
    """

    def __init__(self, data: TrainingSet, folds: int):
        self.spark = data.rows.sparkSession
        self.folds = folds
        if data.record:
            self.folder = f"{data.record}/{_digest([data.fingerprint, list(data.features), data.seed])}"
        else:
            self.folder = storage.scratch_folder(self.spark, "fits")

    def _identity(self, setting: CacheEntry, held_out: int) -> CacheEntry:
        return {
            "setting": setting,
            "fold": None if held_out == NO_FOLD else [held_out, self.folds],
        }

    def get(self, setting: CacheEntry, held_out: int = NO_FOLD) -> CacheEntry | None:
        """Return the cached entry for this setting and fold, or ``None`` if there is none."""
        cache_key = _digest(self._identity(setting, held_out))
        return publishing.read_commits(self.spark, self.folder, cache_key).get(
            cache_key
        )

    def put(
        self, setting: CacheEntry, held_out: int = NO_FOLD, **results: Any
    ) -> CacheEntry:
        """Store the JSON-serializable results of a fit and return the new entry."""
        key_fields = self._identity(setting, held_out)
        publishing.commit(
            self.spark, self.folder, _digest(key_fields), key_fields | results
        )
        return key_fields | results


def _digest(value: Any) -> str:
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[:32]
