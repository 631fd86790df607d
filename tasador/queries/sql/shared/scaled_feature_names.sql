'scaled_area', 'scaled_habitaciones', 'scaled_banos', 'scaled_parqueaderos', 'scaled_estrato',
'scaled_administracion', 'scaled_latitud', 'scaled_longitud', 'scaled_ascensor', 'scaled_chimenea'
