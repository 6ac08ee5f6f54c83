"""Expected wire format for alarm messages."""

from datetime import datetime


def to_wire_alarm(alarm: dict) -> dict:
    """Convert a `brute_rules` alarm to its expected JSON payload."""
    payload = {
        "count" if name == "low_count" else name: (
            value.timestamp() if isinstance(value, datetime) else value
        )
        for name, value in alarm.items()
        if name not in ("seq", "payment_seq")
    }
    for prefix in ("current", "previous") if "current_lat" in payload else ():
        payload[f"{prefix}_location"] = {
            axis: payload.pop(f"{prefix}_{axis}") for axis in ("lat", "lon")
        }
    return payload
