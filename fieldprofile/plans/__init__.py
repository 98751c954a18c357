"""Plans: whole profiles, report storage and the jobs built from them."""
