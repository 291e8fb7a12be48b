-- uses: named_admissions
SELECT *, discharge_date - admission_date AS nights FROM named_admissions WHERE nights >= 0
