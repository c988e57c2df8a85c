"""All jobs and analyses, exposed as functions of `(spark, data_dir)` over a `Dataset` folder.

Queries that write data use an isolated warehouse in the shared folder and return the data read
back from it. `sql/` contains equivalent plain SQL queries for validating the results.
"""

TOPICS = (
    "polling",
    "loading",
    "history",
    "tracks",
    "streams",
    "audits",
    "music",
    "listeners",
    "learning",
)
