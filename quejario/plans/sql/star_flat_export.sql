SELECT _id, expediente, fecha_ingreso, anio_creacion, estado_procesal, razon_social,
       nombre_comercial, giro, sector, area_responsable, estado, motivo_reclamacion, filing_year
FROM described_facts
