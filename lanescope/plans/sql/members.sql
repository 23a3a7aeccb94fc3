-- The importers in scope.
SELECT DISTINCT iso3 FROM bloc_members WHERE bloc IN ('EU', 'EFTA')
