-- Per feed root, the newest folder and the file named after it.
WITH items AS (
    SELECT path, is_dir, list_filter(string_split(path, '/'), lambda s: s <> '') AS segs FROM drop_listing
), roots AS (
    SELECT path AS root, array_to_string(segs, '/') AS k FROM items WHERE is_dir AND len(segs) = 3
), folders AS (
    SELECT array_to_string(segs[1:3], '/') AS k, segs[4] AS folder FROM items WHERE is_dir AND len(segs) = 4
), latest AS (
    SELECT k, max(folder) AS latest_folder FROM folders GROUP BY k
), files AS (
    SELECT array_to_string(segs[1:3], '/') AS k, segs[4] AS folder, segs[5] AS name, path
    FROM items WHERE NOT is_dir AND len(segs) = 5
), chosen AS (
    SELECT f.k, min(f.path) AS file_path FROM files f JOIN latest l ON f.k = l.k AND f.folder = l.latest_folder
    WHERE ends_with(f.name, '_' || l.latest_folder || '.csv') GROUP BY f.k
)
SELECT r.root, l.latest_folder, c.file_path,
       CASE WHEN l.latest_folder IS NULL THEN 'no_folder' WHEN c.file_path IS NULL THEN 'missing_file' ELSE 'ok' END AS status
FROM roots r LEFT JOIN latest l USING (k) LEFT JOIN chosen c USING (k)
