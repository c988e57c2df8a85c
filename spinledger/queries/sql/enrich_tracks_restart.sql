SELECT * EXCLUDE (play_count) FROM ${successful_lookups}
