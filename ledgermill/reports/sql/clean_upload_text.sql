SELECT object_path, regexp_replace(body, '[\[\]"]', '', 'g') AS unbracketed,
    trim(regexp_replace(body, '[!-+/:-@\[-`{-~]', '', 'g'), e' \t\r\n') AS cleaned,
    CAST(len(string_split(cleaned, ',')) AS INTEGER) AS field_count,
    array_to_string(
        string_split(cleaned, ',')[1:if(ends_with(object_path, '/categories.txt'), 4, 3)], ','
    ) AS first_record
FROM old_uploads
