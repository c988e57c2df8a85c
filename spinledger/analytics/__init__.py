"""Analytics on the merged history and the track dimension.

`history` is `Warehouse.all_plays` or the result of `merge_history`, and `tracks` is
`Warehouse.all_tracks` or the result of `build_track_dimension`. Dates are UTC unless stated
otherwise. Windows are partitioned by listener or track alone only when the time grain bounds
the partition size, such as one row per day.
"""
