-- The members of each reported bloc.
-- uses: members
SELECT bloc, iso3 FROM bloc_members WHERE bloc = 'EU' UNION SELECT 'EEA', iso3 FROM members
