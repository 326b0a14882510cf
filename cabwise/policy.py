"""Transport policy: office location, distance tiers, escort and scoring rules.

Thresholds live here, not in the jobs, so an office or a policy change is a new
``Policy`` value rather than a code change.  Hubs and vendors are tables.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    # Office location (degrees) and its operating radius.
    office_lat: float = 11.0168
    office_lon: float = 76.9558
    operating_radius_km: float = 40.0
    # Drop tiers by home-to-office distance (inclusive upper bounds).
    full_home_drop_km: float = 18.0
    conditional_km: float = 25.0
    # Operational zones by distance (inclusive upper bounds).
    core_zone_km: float = 8.0
    # Service bounding box: lat_min, lat_max, lon_min, lon_max (inclusive).
    service_box: tuple = (10.5, 11.5, 76.5, 77.5)
    # Logout hours that need an escort for women: default rule and wide rule.
    escort_hours_default: tuple = (0, 3, 4)
    escort_hours_wide: tuple = (0, 1, 2, 3, 4, 5)
    # Workforce policy checks.
    female_target: float = 0.42
    female_margin: float = 0.02
    hub_radius_km: float = 18.0
    # Dispatch cut-off: a user leaving by 06:30 (seconds ignored) needs a cab.
    dispatch_cutoff_hour: int = 6
    dispatch_cutoff_minute: int = 30

    def escort_hours(self, rule: str = "default") -> tuple:
        if rule == "default":
            return self.escort_hours_default
        if rule == "wide":
            return self.escort_hours_wide
        raise ValueError(f"unknown escort rule {rule!r}")


DEFAULT_POLICY = Policy()
