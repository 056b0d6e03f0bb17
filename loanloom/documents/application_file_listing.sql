SELECT
    file_path,
    coalesce(array_to_string(string_split(file_path, '/')[:-2], '/'), '') AS folder,
    string_split(file_path, '/')[-1] AS file_name,
    strlen(content) AS size_bytes, md5(content) AS md5, updated_at,
    CASE WHEN file_name GLOB 'loan_application_?*.txt' THEN file_name[18:-5] END AS application_id
FROM application_files
