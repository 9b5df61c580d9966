SELECT * FROM constructor_standings_final
