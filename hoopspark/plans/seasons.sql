-- Distinct seasons of the team-season view.
SELECT DISTINCT season FROM ({team_season}) ts
