"""Domain terms, codes and table definitions shared by all jobs.

An *entity* is a municipality, an *area* a state and a *segment* a school network. Source
columns are named in Portuguese; from the silver layer on the English names below are used.
"""

from dataclasses import dataclass

# School networks. The public network combines the state and municipal networks.
UNKNOWN_SEGMENT = -1
UNIDENTIFIED_SEGMENT = 0
STATE_SEGMENT = 2
MUNICIPAL_SEGMENT = 3
PUBLIC_SEGMENT = 5

SEGMENT_NAMES = {
    UNKNOWN_SEGMENT: "unknown",
    UNIDENTIFIED_SEGMENT: "unidentified",
    STATE_SEGMENT: "state",
    MUNICIPAL_SEGMENT: "municipal",
    PUBLIC_SEGMENT: "public",
}

# Raw source values for each network: results mostly use numeric codes, targets use labels.
SEGMENT_CODE_MAPPING = {
    "0": UNIDENTIFIED_SEGMENT,
    "2": STATE_SEGMENT,
    "3": MUNICIPAL_SEGMENT,
    "5": PUBLIC_SEGMENT,
    "Estadual": STATE_SEGMENT,
    "Municipal": MUNICIPAL_SEGMENT,
    "Pública": PUBLIC_SEGMENT,
    "Publica": PUBLIC_SEGMENT,
}

# Each target row holds a trajectory: one target per year, expected to end at 80 percent.
FIRST_TARGET_YEAR = 2024
HORIZON_YEAR = 2030
HORIZON_TARGET = 80.0
TARGET_COLUMNS = {
    year: f"target_{year}" for year in range(FIRST_TARGET_YEAR, HORIZON_YEAR + 1)
}

# Share of pupils at each of the nine proficiency levels.
LEVEL_COLUMNS = tuple(f"level_{level}" for level in range(9))

# Scales: rates are percentages, and a pupil scoring at least 743 counts as literate.
RATE_RANGE = (0.0, 100.0)
SCORE_RANGE = (500.0, 1000.0)
LITERACY_CUTOFF = 743.0

# Territory: an entity id has seven digits, of which the first two are its area code.
ENTITY_ID_WIDTH = 7
AREA_CODE_WIDTH = 2
AREA_COUNT = 27
MAX_ENTITY_COUNT = 5570

# Report labels for national rows, unknown territories and totals across territories.
NATION = "nation"
UNKNOWN = "unknown"
ALL = "all"

# Source-to-silver column name mappings, grouped by data type.
SOURCE_YEAR = "ano"
SOURCE_ENTITY = "id_municipio"
SOURCE_AREA = "sigla_uf"
SOURCE_SEGMENT = "rede"
INTEGER_COLUMNS = {SOURCE_YEAR: "year", "serie": "grade"}
MEASURE_COLUMNS = {
    "taxa_alfabetizacao": "rate",
    "media_portugues": "mean_score",
    **{
        f"proporcao_aluno_nivel_{level}": name
        for level, name in enumerate(LEVEL_COLUMNS)
    },
    **{f"meta_alfabetizacao_{year}": name for year, name in TARGET_COLUMNS.items()},
    "nivel_alfabetizacao": "attainment_level",
    "percentual_participacao": "participation",
}

RESULT = "result"
TARGET = "target"


@dataclass(frozen=True)
class TableSpec:
    """Definition of a source table: its role (result or target) and its key columns."""

    name: str
    role: str
    place: str | None = None

    @property
    def key(self) -> tuple[str, ...]:
        """The natural key. Uniqueness is checked but not enforced."""
        territory_columns = (self.place,) if self.place else ()
        grade_columns = ("grade",) if self.role == RESULT else ()
        return ("year", *territory_columns, *grade_columns, "segment_code")

    @property
    def required(self) -> tuple[str, ...]:
        """The columns that must be non-null for the marts to be published."""
        if not self.place:
            return ()
        measures = ("observed_rate", "mean_score") if self.role == RESULT else ()
        return ("year", self.place, "segment_code", *measures)


ENTITY_RESULT = TableSpec("entity_result", RESULT, "entity_id")
AREA_RESULT = TableSpec("area_result", RESULT, "area")
ENTITY_TARGET = TableSpec("entity_target", TARGET, "entity_id")
AREA_TARGET = TableSpec("area_target", TARGET, "area")
NATIONAL_TARGET = TableSpec("national_target", TARGET)

SOURCES = {
    spec.name: spec
    for spec in (
        ENTITY_RESULT,
        AREA_RESULT,
        ENTITY_TARGET,
        AREA_TARGET,
        NATIONAL_TARGET,
    )
}


@dataclass(frozen=True)
class Level:
    """A territorial level at which the results of one segment are compared with targets."""

    name: str
    result: TableSpec
    target: TableSpec
    segment: int

    @property
    def place(self) -> str:
        """The column that identifies a territory at this level."""
        return self.result.place

    @property
    def table(self) -> str:
        """The name of the silver table that holds the comparison."""
        return f"{self.name}_integrated"


ENTITY_LEVEL = Level("entity", ENTITY_RESULT, ENTITY_TARGET, MUNICIPAL_SEGMENT)
AREA_LEVEL = Level("area", AREA_RESULT, AREA_TARGET, PUBLIC_SEGMENT)

INTEGRATED_LEVELS = {level.table: level for level in (ENTITY_LEVEL, AREA_LEVEL)}
SILVER_TABLES = (*SOURCES, *INTEGRATED_LEVELS)

# Update event types that jobs distinguish.
MEASUREMENT_EVENT = "nova_medicao"
REVISION_EVENT = "revisao_resultado"

# Fields of the update event schema, mapped to their English names.
EVENT_FIELDS = {
    "evento_id": "event_id",
    "publicado_em": "published_at",
    "tipo": "event_type",
    "ano": "year",
    "id_municipio": "entity_id",
    "rede_codigo": "segment_code",
    "taxa_alfabetizacao": "rate",
    "media_portugues": "mean_score",
    "origem": "origin",
}

# Updates that share this key report on the same indicator and form a series.
SERIES_KEY = ("entity_id", "year", "segment_code")
