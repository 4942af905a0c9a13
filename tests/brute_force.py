"""Pure-Python reference implementations of the operators for small lists of (site, time, value)."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import timedelta
from itertools import groupby, pairwise
from statistics import fmean, median_low, pstdev


def is_valid(value: float | None) -> bool:
    return value is not None and 0 <= value < 500


def group_by(rows: Iterable, key: Callable[[tuple], Hashable]) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def clean(readings: Iterable[tuple]) -> list[tuple]:
    valid_rows = [row for row in readings if None not in row[:2] and is_valid(row[2])]
    return sorted(
        min(duplicates)
        for duplicates in group_by(map(tuple, valid_rows), lambda r: r[:2]).values()
    )


def site_hours(readings: Iterable[tuple]) -> list[tuple]:
    """Aggregate clean readings to (site, hour, mean, peak, count, earliest peak timestamp)."""

    def site_and_hour(row: tuple) -> tuple:
        return row[0], row[1].replace(minute=0, second=0, microsecond=0)

    hourly_stats = []
    for key, rows in group_by(clean(readings), site_and_hour).items():
        _, peak_ts, peak = max(rows, key=lambda row: row[2])
        hourly_stats.append(
            (*key, fmean(row[2] for row in rows), peak, len(rows), peak_ts)
        )
    return hourly_stats


def find_gaps(readings: list[tuple]) -> list[tuple]:
    invalid_keys = [
        (site, ts) for site, ts, value in readings if ts and not is_valid(value)
    ]
    return [
        (
            site,
            start,
            end,
            (end - start) // timedelta(seconds=1),
            sum(
                other_site == site and start < ts < end
                for other_site, ts in invalid_keys
            ),
        )
        for (site, start, _), (next_site, end, _) in pairwise(clean(readings))
        if site == next_site and end - start > timedelta(hours=1)
    ]


def spikes(readings: list[tuple]) -> list[tuple]:
    results = []
    for group in group_by(clean(readings), lambda row: (row[0], row[1].hour)).values():
        median = median_low(row[2] for row in group)
        spike_rows = [row for row in group if 0 < 4 * median <= row[2]]
        results += [(*row, median, len(group), row[2] / median) for row in spike_rows]
    return results


def stuck_runs(readings: list[tuple], min_readings: int) -> list[tuple]:
    runs = [
        list(run) for _, run in groupby(clean(readings), lambda row: (row[0], row[2]))
    ]
    return [
        (*run[0][:2], *run[-1][1:], len(run))
        for run in runs
        if len(run) >= min_readings
    ]


def sigma_clipped_stats(
    values: list[float], max_passes: int = 10
) -> tuple[int, int, int, float]:
    """Clip at 3 sigma and return (total count, inlier count, passes that dropped values, mean)."""
    inliers, num_passes = values, 0
    while num_passes < max_passes:
        mean, threshold = fmean(inliers), 3 * pstdev(inliers) + 1e-6
        next_inliers = [value for value in inliers if abs(value - mean) <= threshold]
        if len(next_inliers) == len(inliers):
            break
        inliers, num_passes = next_inliers, num_passes + 1
    return len(values), len(inliers), num_passes, fmean(inliers)
