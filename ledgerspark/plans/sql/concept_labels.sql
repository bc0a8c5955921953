WITH {facts}
SELECT cik, concept, label FROM labels
