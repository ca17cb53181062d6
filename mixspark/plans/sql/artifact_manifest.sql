-- Files under each run's images folder.
SELECT run_id, path, size_bytes FROM run_artifacts WHERE NOT is_dir AND starts_with(path, 'images/')
