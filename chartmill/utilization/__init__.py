"""Healthcare utilization: admissions, readmissions, episodes, occupancy, costs and patient flow."""
