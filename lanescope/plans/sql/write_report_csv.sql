-- uses: report_bundle
SELECT * FROM report_bundle WHERE report = 'by_origin'
