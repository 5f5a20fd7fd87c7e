SELECT report_id,
       if(row_number() OVER (ORDER BY md5('42:' || report_id), report_id) <= (count(*) OVER () + 4) // 5, 'test', 'train') AS subset
FROM threat_reports
