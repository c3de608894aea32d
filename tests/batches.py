"""Hand-made envelope batches with known outcomes (all ids and names are made up)."""

import json
import os


def position(mmsi, name, time, lat, lon, sog, body_mmsi=None, body_lat=None):
    return {"MessageType": "PositionReport",
            "MetaData": {"MMSI": mmsi, "ShipName": name, "time_utc": time, "latitude": lat, "longitude": lon},
            "Message": {"PositionReport": {"Mmsi": body_mmsi if body_mmsi is not None else mmsi,
                                           "Latitude": body_lat if body_lat is not None else lat,
                                           "Longitude": lon, "Sog": sog, "Cog": 90.0, "TrueHeading": 511}}}


def static(mmsi, code):
    return {"MessageType": "ShipStaticData", "MetaData": {"MMSI": mmsi},
            "Message": {"ShipStaticData": {"Type": code}}}


BATCH_ONE = [
    static(1001, "30"),                                                        # 0 overridden by 5
    position(1001, "ALPHA", "2026-07-02T12:00:00Z", 12.0, 50.0, 10.0),         # 1 kept, lower edges
    position(1001, "ALPHA", 1782993600, 12.0, 50.0, 10.0),                     # 2 exact copy of 1
    position(1001, "ALPHA", "2026-07-02T12:00:00.900Z", 12.001, 50.0, 10.0),   # 3 same key as 1
    position(1001, "ALPHA", "2026/07/02 12:10:00", 28.0, 65.0, 12.5),          # 4 kept, upper edges
    static(1001, "81"),                                                        # 5 wins: Tanker
    static(1001, None),                                                        # 6 ignored
    position(1002, "BRAVO", "2026-07-02T12:05:00Z", 35.0, 55.0, 8.0),          # 7 out of bounds
    position(1002, "BRAVO", "2026-07-02T16:05:00+04:00", 20.0, 55.0, None),    # 8 kept, Cargo
    static(1002, "79"),                                                        # 9 types 7 and 8
    position(0, None, "02/07/2026 12:00:00", 0.0, 56.5, 3.0, body_mmsi=1003, body_lat=25.5),  # 10 kept
    position(1003, None, "13/07/2026 12:59:59", 25.5, 56.5, 4.0),              # 11 kept
    position(1003, None, "n/a", 25.5, 56.5, 4.0),                              # 12 bad time
    position(1003, None, "1782993600000", 25.5, 56.5, 4.0),                    # 13 bad time
    position(1003, None, "2026-07-02T12:00:00Z", None, 56.5, 4.0),             # 14 missing coordinate
    {"MessageType": "BaseStationReport", "MetaData": {"MMSI": 1004}},          # 15 ignored
]

BATCH_TWO = [position(1001, "ALPHA", "2026-07-02T12:10:00Z", 27.0, 64.0, 9.0)]

ID_LESS = [position(None, "GHOST", "2026-07-03T00:00:00Z", 20.0, 55.0, 5.0)]


def write_batch(folder, name, messages):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        json.dump(messages, fh)
    return os.path.join(folder, name)
