SELECT * EXCLUDE (run_at) FROM {{plans/loaded_facts}}
