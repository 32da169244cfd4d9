"""Streaming jobs that maintain running counts. Each batch is aggregated before it is merged with stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.energy import SOFT_AND_HARD_BANDS, Bands
from skytally.functions.grid import CELL_COLUMNS, TILE_COLUMNS, tile
from skytally.functions.mission_time import WEEK, day_number, period_number
from skytally.functions.quality import is_valid_timed_photon
from skytally.operators.circles import (
    alerts,
    count_patches,
    count_daily_photons,
    filter_usable_markers,
)
from skytally.operators.colours import (
    count_bands,
    scale_channels,
    band_count_aggregates,
)
from skytally.operators.counts import sum_by_key, count_by_bin
from skytally.operators.ordering import collect_distinct_periods
from skytally.operators.raster import Canvas, paint
from skytally.operators.wide import to_integer_long_counts
from skytally.settings import DEFAULT_SETTINGS, Settings
from skytally.storage.store import Table
from skytally.storage.workspace import checkpointed
from skytally.streaming.job import StreamJob

BAND_COUNTS_SCHEMA = "n_photons bigint, red bigint, green bigint, blue bigint"


class TotalsStream(StreamJob):
    """Maintain running totals per cell and bin."""

    TOTALS = Table("totals", "cell_ra int, cell_dec int, bin_no int, n_photons bigint")

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, settings.folder(root))
        self.settings = settings

    def adopt(self, wide_totals: DataFrame) -> None:
        """Bootstrap the store from the wide-format totals of earlier runs. No-op if it already has a commit."""
        if self.store.version == 0:
            with self.store.commit():
                self._add(to_integer_long_counts(wide_totals, self.settings))

    def update(self, batch: DataFrame) -> None:
        self._add(count_by_bin(batch, self.settings))

    def result(self) -> DataFrame:
        return self.store.read(self.TOTALS)

    def _add(self, counts: DataFrame) -> None:
        self.store.replace(
            self.TOTALS,
            sum_by_key(counts, self.result(), keys=[*CELL_COLUMNS, "bin_no"]),
        )


class DailyBandsStream(StreamJob):
    """Maintain band counts per detection day and ten-degree tile, rewriting only the affected quarter partitions."""

    DAILY = Table(
        "daily",
        f"day_no int, tile_ra int, tile_dec int, {BAND_COUNTS_SCHEMA}, quarter int",
        ("quarter",),
    )

    def update(self, batch: DataFrame) -> None:
        keys = {"quarter": period_number(13 * WEEK), "day_no": day_number(), **tile()}
        counts = (
            batch.filter(is_valid_timed_photon())
            .withColumns(keys)
            .groupBy(*keys)
            .agg(*band_count_aggregates())
        )
        counts = checkpointed(counts)
        quarters = collect_distinct_periods(counts, "quarter")
        updated = sum_by_key(
            counts,
            self.store.read(self.DAILY, quarters),
            keys=["quarter", "day_no", *TILE_COLUMNS],
        )
        self.store.replace(self.DAILY, updated, quarters)

    def result(self) -> DataFrame:
        return self.store.read(self.DAILY).drop("quarter")


class SkyImageStream(StreamJob):
    """Maintain the rendered pixels of the sky image."""

    CELLS = Table("cells", f"cell_ra int, cell_dec int, {BAND_COUNTS_SCHEMA}")
    PIXELS = Table("pixels", "x int, y int, red int, green int, blue int")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings = DEFAULT_SETTINGS,
        bands: Bands = SOFT_AND_HARD_BANDS,
    ) -> None:
        super().__init__(spark, settings.folder(root), bands=bands)
        self.settings, self.bands = settings, bands

    def update(self, batch: DataFrame) -> None:
        cells = sum_by_key(
            count_bands(batch, self.bands, self.settings),
            self.store.read(self.CELLS),
            keys=CELL_COLUMNS,
        )
        self.store.replace(self.CELLS, cells)
        self.store.replace(
            self.PIXELS,
            paint(
                scale_channels(self.store.read(self.CELLS)), Canvas(self.settings.grid)
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.PIXELS)


class AlertStream(StreamJob):
    """Maintain alerts for monitored sky circles. Each batch recomputes them, so late data can retract an alert."""

    DAILY = Table("daily", "marker_id bigint, day_no int, n_photons bigint")
    ALERTS = Table("alerts", f"{DAILY.schema}, n_before bigint")

    def __init__(self, spark: SparkSession, folder: str, markers: DataFrame) -> None:
        self.markers = filter_usable_markers(markers)
        marker_hash = F.xxhash64("marker_id", "ra_deg", "dec_deg", "radius_deg")
        super().__init__(
            spark,
            folder,
            watch_list=self.markers.agg(F.bit_xor(marker_hash)).first()[0],
        )
        self._max_patches = count_patches(self.markers)

    def update(self, batch: DataFrame) -> None:
        counts = count_daily_photons(batch, self.markers, max_patches=self._max_patches)
        self.store.replace(
            self.DAILY,
            sum_by_key(
                counts, self.store.read(self.DAILY), keys=["marker_id", "day_no"]
            ),
        )
        self.store.replace(self.ALERTS, alerts(self.store.read(self.DAILY)))

    def result(self) -> DataFrame:
        return self.store.read(self.ALERTS)
