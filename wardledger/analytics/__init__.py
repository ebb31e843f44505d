"""Revenue, attendance, encounter closure and patient care metrics."""
