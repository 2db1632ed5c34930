SELECT load_id, competition_id,
       CASE WHEN load_status = 'SUCCESS' THEN 'DW Daily Load - SUCCESS'
            ELSE 'DW Daily Load - FAILED' END AS subject,
       CASE WHEN load_status = 'SUCCESS' THEN 'The data warehouse daily load completed successfully.'
            ELSE 'DW daily load FAILED with error: '
                 || coalesce(left(error_message, 4000), 'Unknown error') END AS body
FROM load_log
