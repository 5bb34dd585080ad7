"""Readmission risk, length of stay, quality measures, care gaps and the patient mart."""
