"""Declared schemas of the weather feeds, so that no pass is spent on inference and a
field that a batch lacks loads as NULL."""

from __future__ import annotations

# One current-weather document as the provider sends it.
SNAPSHOT_DOCUMENT = """
coord struct<lon double, lat double>,
weather array<struct<id bigint, main string, description string, icon string>>,
main struct<temp double, feels_like double, temp_min double, temp_max double, pressure bigint, humidity bigint>,
visibility bigint,
wind struct<speed double, deg bigint, gust double>,
clouds struct<all bigint>,
rain struct<`1h` double>,
sys struct<sunrise bigint, sunset bigint>,
dt bigint, timezone bigint, id bigint, cod bigint
"""

# Landed documents as tables; their landing times carry no zone and are UTC.
SNAPSHOTS = "file_path string, city string, batch string, landed_at timestamp_ntz," + SNAPSHOT_DOCUMENT
HISTORY = """
file_path string, city string, folder string, landed_at timestamp_ntz, city_id bigint, cnt bigint,
list array<struct<
  dt bigint,
  main struct<temp double, feels_like double, temp_min double, temp_max double, pressure bigint, humidity bigint>,
  wind struct<speed double, deg bigint>,
  clouds struct<all bigint>,
  weather array<struct<id bigint, main string, description string, icon string>>>>
"""
