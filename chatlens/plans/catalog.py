"""Jobs over channels, VODs, the watchlist and processing marks of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import catalog as C
from chatlens.session import run_dir
from chatlens.sources import state
from chatlens.sources.tables import Tables


def resolve_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised watchlist logins with their channel id (null if unknown)."""
    t = Tables(spark, folder)
    return C.resolve_watchlist(t.watchlist, t.streamers)


def unknown_watchlist_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Watchlist logins that match no channel, with the number of lines naming each."""
    t = Tables(spark, folder)
    return C.unknown_watchlist_logins(t.watchlist, t.streamers)


def import_marks(spark: SparkSession, folder: str) -> DataFrame:
    """The processing marks, one row per lower-cased login, highest mark winning."""
    return C.import_marks(Tables(spark, folder).vod_marks)


def marks_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Logins whose marks disagree, with all their marks and the one that wins."""
    return C.marks_conflicts(Tables(spark, folder).vod_marks)


def lookup_last_vod(spark: SparkSession, folder: str) -> DataFrame:
    """Every watchlist login with its current mark, 0 when it has none."""
    t = Tables(spark, folder)
    logins = C.resolve_watchlist(t.watchlist, t.streamers).select("login")
    return C.lookup_last_vod(logins, C.import_marks(t.vod_marks))


def select_new_vods(spark: SparkSession, folder: str) -> DataFrame:
    """Each watched channel's ten newest VODs above its mark."""
    t = Tables(spark, folder)
    return C.select_new_vods(t.watchlist, t.streamers, t.videos, C.import_marks(t.vod_marks), 10)


def advance_marks(spark: SparkSession, folder: str) -> DataFrame:
    """The marks after processing the new VODs, stored as a new snapshot and read back."""
    t = Tables(spark, folder)
    marks = C.import_marks(t.vod_marks)
    new = C.select_new_vods(t.watchlist, t.streamers, t.videos, marks, 10)
    store = state.SnapshotStore(spark, run_dir(spark, "marks"))
    path = store.write(C.advance_marks(marks, new), store.latest() + 1, files=1)
    return spark.read.parquet(path)


def recent_vods(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's ten newest VODs, ranked."""
    return C.recent_vods(Tables(spark, folder).videos, 10)


def recent_vods_overall(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest VODs across all watched channels."""
    t = Tables(spark, folder)
    return C.recent_vods_overall(t.watchlist, t.streamers, t.videos, 10)


def latest_vod_per_streamer(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel login's highest VOD id by numeric value."""
    return C.latest_vod_per_streamer(Tables(spark, folder).videos)


def vod_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Clean VOD catalogue with numeric id, duration in seconds and start instant."""
    return C.vod_catalog(Tables(spark, folder).videos)


def export_marks_json(spark: SparkSession, folder: str) -> DataFrame:
    """Store the imported marks as a JSON checkpoint document and read its states back."""
    marks = C.import_marks(Tables(spark, folder).vod_marks)
    store = state.SnapshotStore(spark, run_dir(spark, "marks_json"), fmt="json")
    path = state.write_marks_document(marks, store)
    return state.read_marks_document(spark, path)
