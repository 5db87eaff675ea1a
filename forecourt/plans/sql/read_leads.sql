SELECT
    file_name,
    line_no,
    nullif(fields[1], '') AS customer_id,
    nullif(fields[2], '') AS first_name,
    nullif(fields[3], '') AS middle_name,
    nullif(fields[4], '') AS campaign_response,
    nullif(fields[5], '') AS site_time,
    nullif(fields[6], '') AS site_visits,
    nullif(fields[7], '') AS interest_sports,
    nullif(fields[8], '') AS interest_movies,
    nullif(fields[9], '') AS interest_technology,
    nullif(fields[10], '') AS interest_finance,
    nullif(fields[11], '') AS interest_politics,
    nullif(fields[12], '') AS interest_travel,
    nullif(fields[13], '') AS interest_business,
    nullif(fields[14], '') AS interest_international,
    nullif(fields[15], '') AS age,
    nullif(fields[16], '') AS gender,
    nullif(fields[17], '') AS relationship_status,
    nullif(fields[18], '') AS family_size,
    nullif(fields[19], '') AS job_level,
    nullif(fields[20], '') AS family_income,
    nullif(fields[21], '') AS vehicles_owned
FROM upload_lines
WHERE source = 'lead_uploads' AND is_kept
