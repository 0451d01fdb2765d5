"""A synthetic CSV delivery that passes every data quality check."""

from pathlib import Path

from goalpost.sources.areas import BRAZILIAN_AREAS
from tests.awkward_exports import LEVEL_COLUMNS, TARGET_COLUMNS

RATES = {"1100015": 70, "1100023": 40, "3500105": 55, "9900001": 62}
YEARS = (2023, 2024, 2025)

RESULT_HEADER = "serie,rede,taxa_alfabetizacao,media_portugues," + ",".join(
    LEVEL_COLUMNS
)
TARGET_HEADER = (
    f"rede,taxa_alfabetizacao,{','.join(TARGET_COLUMNS)},percentual_participacao"
)
TARGET_VALUES = "60,63,66,70,73,76,80,91.5"


def write(folder: Path, **extra_lines: str) -> str:
    """Write the five source CSV files, appending any extra line passed under a source's name."""
    area_rates = {area: 50 + i for i, (_, area, _, _) in enumerate(BRAZILIAN_AREAS)}
    sources = {
        "entity_result": _results("id_municipio", RATES),
        "area_result": _results("sigla_uf", area_rates),
        "entity_target": _targets("id_municipio", RATES, "Municipal"),
        "area_target": _targets("sigla_uf", area_rates, "Pública"),
        "national_target": [f"ano,{TARGET_HEADER}", f"2024,Pública,59,{TARGET_VALUES}"],
    }
    folder.mkdir(parents=True)
    for name, lines in sources.items():
        text = "\n".join([*lines, extra_lines.get(name, "")])
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(folder)


def _results(territory_column, rates):
    return [f"ano,{territory_column},{RESULT_HEADER}"] + [
        f"{year},{territory},2,{segment},{_rate_for_year(rate, year) + offset},750{',11' * len(LEVEL_COLUMNS)}"
        for territory, rate in rates.items()
        for year in reversed(YEARS)
        for segment, offset in ((5, 1), (3, 0), (2, 2))
    ]


def _targets(territory_column, rates, segment):
    return [f"ano,{territory_column},{TARGET_HEADER}"] + [
        f"{year},{territory},{segment},{_rate_for_year(rate, year)},{TARGET_VALUES}"
        for territory, rate in rates.items()
        for year in YEARS
    ]


def _rate_for_year(rate, year):
    return rate + (year - 2024) * (rate % 7 - 3)
