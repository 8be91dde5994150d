-- uses: report_full_curriculum
SELECT * FROM report_full_curriculum
