"""Builders for small hand-made input folders (one Parquet file per table)."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

REGISTRY_TYPES = {
    "installation_id": pa.string(),
    "registry_code": pa.string(),
    "installation_identifier": pa.int64(),
    "installation_name": pa.string(),
    "activity_type_code": pa.string(),
    "activity_type": pa.string(),
    "permit_identifier": pa.string(),
    "permit_revocation_date": pa.string(),
    "city": pa.string(),
    "postal_code": pa.string(),
    "year_of_first_emissions": pa.string(),
    "year_of_last_emissions": pa.string(),
    "account_holder_name": pa.string(),
    "holder_lei": pa.string(),
    "nace_actividad": pa.string(),
    "lat_ets_verified": pa.string(),
    "lon_ets_verified": pa.string(),
    "coord_source": pa.string(),
    "universo_estacionarias": pa.bool_(),
    "as_of": pa.string(),
    "fuente_base": pa.string(),
}
PANEL_TYPES = {
    "registry_code": pa.string(),
    "installation_identifier": pa.int64(),
    "period_year": pa.int32(),
    "verified_emissions": pa.int64(),
    "allocation": pa.int64(),
    "excluded": pa.bool_(),
}
GEOMETRY = pa.struct([("type", pa.string()), ("coordinates", pa.string())])


def site(code: str, ident: int, lat="45.0", lon="10.0", **kw) -> dict:
    row = {k: None for k in REGISTRY_TYPES}
    row.update(
        installation_id=f"{code}_{ident}",
        registry_code=code,
        installation_identifier=ident,
        installation_name=f"Plant {code} {ident}",
        activity_type_code="20",
        activity_type="Combustion of fuels",
        lat_ets_verified=lat,
        lon_ets_verified=lon,
        universo_estacionarias=True,
        as_of="2026-07-10",
        account_holder_name=f"Holder {code}",
    )
    row.update(kw)
    return row


def year(code: str, ident: int, yr: int, em=None, alloc=None, ex=None) -> dict:
    return dict(
        registry_code=code, installation_identifier=ident, period_year=yr, verified_emissions=em, allocation=alloc, excluded=ex
    )


def polygon(rings: list) -> dict:
    return {"type": "Polygon", "coordinates": json.dumps(rings)}


def multipolygon(parts: list) -> dict:
    return {"type": "MultiPolygon", "coordinates": json.dumps(parts)}


def _write(path: str, rows: list[dict], types: dict) -> None:
    cols = {k: [r.get(k) for r in rows] for k in types}
    pq.write_table(pa.table({k: pa.array(v, type=types[k]) for k, v in cols.items()}), path)


def write_folder(
    folder: str,
    registry: list[dict],
    panel: list[dict],
    regions: list[tuple[str, str, dict]] = (),
    cubes: list[tuple[str, dict]] = (),
    selections: list[tuple] = ((1, "All", None, None),),
    comparisons: list[tuple] = ((1, "Same", 1, 1),),
    areas: list[tuple[int, dict]] = (),
    terms: list[tuple[int, str]] = ((1, "plant"),),
    factors: list[tuple[int, float]] = ((2026, 0.975), (2030, 0.515), (2034, 0.0)),
) -> str:
    os.makedirs(folder, exist_ok=True)

    def p(table: str) -> str:
        return os.path.join(folder, f"{table}.parquet")

    _write(p("installations"), registry, REGISTRY_TYPES)
    _write(p("installation_years"), panel, PANEL_TYPES)
    _write(
        p("nuts_regions"),
        [dict(nuts_id=c, levl_code=2, cntr_code=c[:2], name_latn=f"Region {c}", geometry=g) for c, _, g in regions],
        {"nuts_id": pa.string(), "levl_code": pa.int32(), "cntr_code": pa.string(), "name_latn": pa.string(), "geometry": GEOMETRY},
    )
    _write(
        p("stat_cubes"),
        [dict(source_key=k, title=k, downloaded="2026-09-13", document=json.dumps(d)) for k, d in cubes],
        {"source_key": pa.string(), "title": pa.string(), "downloaded": pa.string(), "document": pa.string()},
    )
    _write(p("phaseout_factors"), [dict(year=y, factor=f) for y, f in factors], {"year": pa.int32(), "factor": pa.float64()})
    _write(
        p("map_selections"),
        [dict(selection_id=a, label=b, field=c, value=d) for a, b, c, d in selections],
        {"selection_id": pa.int64(), "label": pa.string(), "field": pa.string(), "value": pa.string()},
    )
    _write(
        p("comparisons"),
        [dict(comparison_id=a, label=b, a_selection_id=c, b_selection_id=d) for a, b, c, d in comparisons],
        {"comparison_id": pa.int64(), "label": pa.string(), "a_selection_id": pa.int64(), "b_selection_id": pa.int64()},
    )
    _write(
        p("drawn_areas"),
        [dict(area_id=a, label=f"Area {a}", geometry=g) for a, g in areas],
        {"area_id": pa.int64(), "label": pa.string(), "geometry": GEOMETRY},
    )
    _write(p("search_terms"), [dict(term_id=a, term=b) for a, b in terms], {"term_id": pa.int64(), "term": pa.string()})
    return folder
