area, habitaciones, banos, parqueaderos, estrato, administracion, latitud, longitud, ascensor, chimenea
