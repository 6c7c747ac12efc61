SELECT * EXCLUDE (reasons), reasons = '' AS is_valid, reasons FROM {{validated_sales}}
