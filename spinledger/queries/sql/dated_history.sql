-- The history without null times, with each play's day and month.
SELECT *, played_at::DATE AS day, date_trunc('month', played_at)::DATE AS month_start
FROM ${build_all_plays}
WHERE played_at IS NOT NULL
